"""Document keys and joins that tolerate null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.llm.batches import sanitize_text


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies a document by its `id` and text hash.

    Keys sort by id (nulls last), then by text hash. The key itself is never null.
    """
    return F.struct(
        F.isnull(id_column).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def join_document_results(
    documents_df: DataFrame, key: Column, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Deduplicate documents by key and left join the `(key, finding)` results.

    Returns the joined DataFrame and the name of its result column. Duplicates are combined map-side
    and the join reuses the deduplication shuffle, so text is shuffled once, with no hot keys.
    """
    key_column = unique_column_name(documents_df, "key")
    result_column = unique_column_name(documents_df, "finding")
    # Persisted keys have nullable fields. An implicit cast in the join would add a second shuffle.
    key = key.cast(results_df.schema["key"].dataType)
    deduplicated_df = documents_df.withColumn(key_column, key).dropDuplicates(
        [key_column]
    )
    results_df = results_df.select(
        F.col("key").alias(key_column), F.col("finding").alias(result_column)
    )
    return (
        deduplicated_df.join(results_df, key_column, "left").drop(key_column),
        result_column,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
