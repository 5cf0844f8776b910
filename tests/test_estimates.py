"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from dockhand.definitions import read_definition
from dockhand.quality.profiles import staged_column_profile
from dockhand.reports.rollups import location_vendor_reach
from dockhand.reports.spend import order_amount_quantiles
from tests.support import to_sorted_rows, run_sql, sample_folder


@pytest.fixture(params=["large", "awkward"])
def source(request, awkward) -> str:
    return sample_folder("sf0.1") if request.param == "large" else awkward


def assert_last_column_is_close(
    actual: list[tuple], exact: list[tuple], rel_tol: float
) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in exact]
    for row, exact_row in zip(actual, exact):
        assert row[-1] == pytest.approx(exact_row[-1], rel=rel_tol, abs=2)


def test_column_profile(spark, source):
    exact = to_sorted_rows(run_sql(read_definition("exact_column_profile"), source))
    assert_last_column_is_close(
        to_sorted_rows(staged_column_profile(spark, source)), exact, 0.05
    )


def test_vendor_reach(spark, source):
    exact = to_sorted_rows(run_sql(read_definition("exact_vendor_reach"), source))
    assert_last_column_is_close(
        to_sorted_rows(location_vendor_reach(spark, source)), exact, 0.1
    )


def test_order_amount_quantiles(spark, source):
    exact = dict(
        to_sorted_rows(run_sql(read_definition("order_amounts_by_subsidiary"), source))
    )
    actual = to_sorted_rows(order_amount_quantiles(spark, source))
    assert [row[:2] for row in actual] == [
        (key, len(amounts)) for key, amounts in exact.items()
    ]
    for subsidiary, order_count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank, upper_rank = (
                bisect_fn(exact[subsidiary], value)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank / order_count <= probability + 0.005
                and upper_rank / order_count >= probability - 0.005
            )
