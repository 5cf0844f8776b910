"""Salted equi-joins that spread hot keys across tasks, regardless of session configuration.

A shuffle join sends all rows with the same key to one task, and does the same for null keys. To
avoid this skew, keys are counted first, and any key that would overload a task is split across
several salt values. The other table's rows for that key are replicated for every salt. Null keys
are counted like any other key, but have no matching rows to replicate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import column
from dockhand.runtime import (
    fits_one_task,
    materialize,
    observe_metrics,
    will_be_broadcast,
)

# Keys with fewer rows are not worth salting, regardless of the number of tasks.
_MIN_HOT_KEY_ROWS = 1000

_KEY = "_hot_key"
_SALTS = "_salts"
_SALT = "_salt"
_COPY = "_copy"


def skew_aware_join(
    left_df: DataFrame,
    left_key: str,
    right_df: DataFrame,
    right_key: str,
    how: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join in which only the left side may have hot keys.

    Skew detection is skipped if Spark will broadcast the right side or the left fits in one task.
    Otherwise it takes an extra scan of the join key; pass `keys_from` to scan a cheaper source.
    """
    join_condition = column(left_key) == column(right_key)
    key_source_df = left_df if keys_from is None else keys_from
    skip_salting = (
        left_df.isStreaming
        or fits_one_task(key_source_df)
        or will_be_broadcast(right_df)
    )
    hot_keys = None if skip_salting else _find_hot_keys(key_source_df, left_key)
    if hot_keys is None:
        return left_df.join(right_df, join_condition, how)

    def with_salt_count(df: DataFrame, key: str) -> DataFrame:
        # Safe to broadcast: each hot key exceeds an average task's rows, so there are fewer than tasks.
        joined_df = df.join(
            F.broadcast(hot_keys), column(key).eqNullSafe(F.col(_KEY)), "left"
        )
        return joined_df.withColumn(_SALTS, F.coalesce(_SALTS, F.lit(1))).drop(_KEY)

    # Salt by partition ID, which is stable across task retries even if the row order is not.
    salted_df = with_salt_count(left_df, left_key).withColumn(
        _SALT, F.spark_partition_id() % F.col(_SALTS)
    )
    replicated_df = with_salt_count(
        right_df.where(column(right_key).isNotNull()), right_key
    )
    replicated_df = replicated_df.withColumn(
        _COPY, F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1))
    )
    same_salt = F.col(_SALT) == F.col(_COPY)
    return (
        salted_df.drop(_SALTS)
        .join(replicated_df.drop(_SALTS), join_condition & same_salt, how)
        .drop(_SALT, _COPY)
    )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Find keys larger than the average partition, with four salts per partition's worth of rows."""
    key_counts = df.groupBy(column(key).alias(_KEY)).count()
    key_counts, observation = observe_metrics(
        key_counts, total=F.sum("count"), most=F.max("count")
    )
    frequent_keys = materialize(key_counts.where(F.col("count") >= _MIN_HOT_KEY_ROWS))
    total_rows, max_key_rows = (
        observation.get[name] or 0 for name in ("total", "most")
    )
    avg_partition_rows = total_rows / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if max_key_rows < _MIN_HOT_KEY_ROWS or max_key_rows <= avg_partition_rows:
        return None
    salt_count = F.ceil(4 * F.col("count") / avg_partition_rows).alias(_SALTS)
    return frequent_keys.where(F.col("count") > avg_partition_rows).select(
        _KEY, salt_count
    )
