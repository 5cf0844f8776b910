"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).to_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def submit_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], DataFrame]
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the `job` of each selected test in the module and yield futures keyed by job name.

    Small jobs spend most of their time waiting, so they are run concurrently.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    jobs = [item.callspec.params["job"] for item in tests if "job" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job: run_job(job).toArrow(), job)
        for job in dict.fromkeys(jobs)
    }
    pool.shutdown(cancel_futures=True)


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the table's rows as tuples in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sort_rows(zip(*column_values))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since their final digits may vary."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for row, expected_row in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert row == expected_row or all(map(_values_match, row, expected_row)), (
            row,
            expected_row,
        )


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-9)
    return value == expected
