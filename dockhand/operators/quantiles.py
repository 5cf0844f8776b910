"""Exact quantiles of integer measurements, such as days or seconds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def summarize_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute `count`, `mean`, `max` and each named percentile per group.

    Percentile p is the smallest value with at least p% of the group at or below it (nearest rank).
    Rows are first counted per value, so only each group's histogram needs sorting.
    """
    histogram = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    window = Window.partitionBy(*keys)
    cumulative_df = histogram.withColumns(
        {
            "_so_far": F.sum("_rows").over(window.orderBy(value_col)),
            "_all": F.sum("_rows").over(window),
        }
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("_rows").alias("count"),
        (F.sum(F.col(value_col) * F.col("_rows")) / F.sum("_rows")).alias("mean"),
        F.max(value_col).alias("max"),
        *(
            F.min(
                F.when(
                    F.col("_so_far") * 100 >= F.col("_all") * percentile,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
