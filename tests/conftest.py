"""Shared fixtures for all tests."""

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from dockhand.operators.projection import conform_to_schema
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import create_small_dataframe
from dockhand.session import build_session
from dockhand.sources.tables import Tables, open_source
from dockhand.storage import StoragePath
from tests.awkward import write_edge_case_source
from tests.support import sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry each failed task once to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, sample) -> str:
    source_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_source(source_dir, like=sample, seed=1)
    return str(source_dir)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and rows."""

    def create_dataframe(schema: str, *rows: Sequence) -> DataFrame:
        return create_small_dataframe(spark, rows, schema)

    return create_dataframe


@pytest.fixture
def source_with(spark, table, sample) -> Callable[..., Tables]:
    """Return a function that overrides a sample table. Overrides accumulate; omitted columns are null."""
    tables = open_source(spark, sample)

    def override_table(name: str, schema: str, *rows: Sequence) -> Tables:
        tables[name] = conform_to_schema(table(schema, *rows), tables[name].schema)
        return tables

    return override_table


@pytest.fixture
def folder(spark, tmp_path) -> StoragePath:
    return StoragePath(spark, tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
