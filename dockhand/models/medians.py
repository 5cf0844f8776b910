"""Expanding-window medians and absolute deviation quantiles over each group's preceding rows.

Each group is split into periods small enough for one task to sort. Spark builds fixed-width
histograms of the values and accumulates them across periods. A period therefore needs only its own
rows and one histogram per measure, regardless of how much history precedes it.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockhand.operators.ordered import (
    DEFAULT_GROUP_ROWS,
    GROUP_ROWS_SETTING,
    OrderedGroups,
)
from dockhand.operators.projection import union_all
from dockhand.runtime import materialize_with_metrics

# About 0.0001. A power of two, so binning preserves integers exactly.
BIN_WIDTH = 2.0**-13

_PLACE = "_place"
_PERIOD = "_period"
_WEIGHT = "_weight"
_BATCH = "_batch"
_GROUP = "_group"
_SUMMARY_DDL = "struct<count: bigint, median: double, gap: double>"

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_prior_medians(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    measures: Sequence[str],
    quantile: float,
) -> DataFrame:
    """Return each row's `key`, `order_by` and a per-measure summary of its group's preceding rows.

    A summary holds the non-null `count`, the `median`, and `gap`, the given `quantile` of absolute
    deviations from that median. Values are rounded to the nearest multiple of BIN_WIDTH, so the
    error is at most BIN_WIDTH / 2 for the median and BIN_WIDTH for the gap. Keys must not
    be null.
    """
    spark = df.sparkSession
    rows_per_period = int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))
    numbered = OrderedGroups.of(df, [key], order_by).running_sum(_PLACE, F.lit(1)).rows
    binned = numbered.select(
        key,
        *order_by,
        _PLACE,
        F.floor((F.col(_PLACE) - 1) / rows_per_period).alias(_PERIOD),
        F.lit(1).cast("bigint").alias(_WEIGHT),
        *(
            (F.rint(F.col(name) / BIN_WIDTH) * BIN_WIDTH).alias(name)
            for name in measures
        ),
    )
    binned, metrics = materialize_with_metrics(
        binned, rows=F.count("*"), last=F.max(_PERIOD)
    )
    if metrics["last"]:
        binned = union_all(
            [binned, *(_build_prior_histograms(binned, key, name) for name in measures)]
        )

    def summarize_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([(_GROUP, "ascending"), (_PLACE, "ascending")])
        groups, row_nums, weights = (
            batch[name].to_numpy() for name in (_GROUP, _PLACE, _WEIGHT)
        )
        ends = np.flatnonzero(row_nums)
        starts = np.searchsorted(groups, groups[ends])
        result = batch.select([key, *order_by]).take(ends)
        for name in measures:
            summaries = _summarize_ranges(batch[name], weights, starts, ends, quantile)
            result = result.append_column(name, summaries)
        return result

    # Batch small groups together to avoid the overhead of one UDF call per group.
    num_batches = (
        metrics["rows"] // rows_per_period + spark.sparkContext.defaultParallelism
    )
    summaries = (F.lit(None).cast(_SUMMARY_DDL).alias(name) for name in measures)
    return (
        binned.withColumn(_BATCH, F.pmod(F.xxhash64(key), F.lit(num_batches)))
        .withColumn(
            _GROUP,
            F.dense_rank().over(Window.partitionBy(_BATCH, _PERIOD).orderBy(key)),
        )
        .groupBy(_BATCH, _PERIOD)
        .applyInArrow(summarize_batch, binned.select(key, *order_by, *summaries).schema)
    )


def _build_prior_histograms(binned: DataFrame, key: str, measure: str) -> DataFrame:
    """Return one row per period and distinct prior value, frequency-weighted, with row number 0."""
    last_periods = (
        binned.where(F.col(_PERIOD) > 0).groupBy(key).agg(F.max(_PERIOD).alias("_last"))
    )
    counts = binned.where(F.isnotnull(measure)).groupBy(key, measure, _PERIOD).count()
    prior_counts = counts.join(last_periods, key).where(F.col(_PERIOD) < F.col("_last"))
    bin_window = Window.partitionBy(key, measure).orderBy(_PERIOD)
    totals = prior_counts.withColumns(
        {
            _WEIGHT: F.sum("count").over(bin_window),
            "_next": F.lead(_PERIOD).over(bin_window),
        }
    )
    periods = F.explode(F.sequence(F.col(_PERIOD) + 1, F.coalesce("_next", "_last")))
    return totals.select(
        key, measure, _WEIGHT, F.lit(0).alias(_PLACE), periods.alias(_PERIOD)
    )


def _summarize_ranges(
    values: pa.ChunkedArray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    quantile: float,
) -> pa.Array:
    """Compute the count, median and gap of the values in each half-open range `[start, end)`."""
    weights = weights * values.is_valid().to_numpy()
    cumulative_weights = _prefix_sums(weights)
    counts = cumulative_weights[ends] - cumulative_weights[starts]
    value_at = _build_range_rank_lookup(
        values.fill_null(0.0).to_numpy(), weights, starts, ends
    )
    max_rank = np.maximum(counts - 1, 0)

    # The values closest to the median have consecutive ranks. Binary search for the first one.
    span = (quantile * max_rank).astype(np.int64)
    low = np.zeros_like(max_rank)
    high = max_rank - span
    with np.errstate(invalid="ignore"):
        medians = (value_at(max_rank // 2) + value_at(counts // 2)) / 2
        while (is_active := low < high).any():
            mid = (low + high) // 2
            go_right = is_active & (
                medians - value_at(mid) > value_at(mid + span + 1) - medians
            )
            low, high = np.where(go_right, mid + 1, low), np.where(go_right, high, mid)
        gaps = np.maximum(medians - value_at(low), value_at(low + span) - medians)
    masked_stats = (pa.array(stat, mask=counts == 0) for stat in (medians, gaps))
    return pa.StructArray.from_arrays(
        [pa.array(counts), *masked_stats], ["count", "median", "gap"]
    )


def _build_range_rank_lookup(
    values: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps one zero-based rank per range to the value at that rank.

    Uses a wavelet matrix: values are encoded in sorted order, and each level resolves one bit.
    """
    distinct, codes = np.unique(values, return_inverse=True)
    levels = []
    for bit in reversed(range((len(distinct) - 1).bit_length())):
        is_low = (codes >> bit) & 1 == 0
        levels.append((_prefix_sums(is_low), _prefix_sums(weights * is_low)))
        permutation = np.argsort(~is_low, kind="stable")
        codes = codes[permutation]
        weights = weights[permutation]

    def select_by_rank(ranks: np.ndarray) -> np.ndarray:
        result_codes = np.zeros_like(ranks)
        bounds = np.stack([starts, ends])
        for low_counts, low_weights in levels:
            weight_below = low_weights[bounds[1]] - low_weights[bounds[0]]
            is_high = ranks >= weight_below
            low_bounds = low_counts[bounds]
            bounds = np.where(is_high, low_counts[-1] + bounds - low_bounds, low_bounds)
            result_codes = 2 * result_codes + is_high
            ranks = ranks - weight_below * is_high
        return distinct.take(result_codes, mode="clip")

    return select_by_rank


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.append(0, values.cumsum())
