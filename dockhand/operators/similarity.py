"""Fuzzy matching of strings within an edit distance of one or two, without a cross join.

Blocking keys are generated by deleting up to two characters from each string (symmetric deletion).
Two similar strings always share a key, so comparing only within blocks misses no matches. Strings
in a block are also close to each other, so block size is bounded by the alphabet, not the table.

Few deletions are needed. Two similar strings differ only right after their common prefix and right
before their common suffix. Characters are therefore deleted only at branch positions, where another
string with the same prefix or suffix diverges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.operators.joins import lookup
from dockhand.runtime import materialize, repartition_small_scan

MAX_EDITS = 2


def find_similar_text_pairs(texts: DataFrame) -> DataFrame:
    """Return `(text, other_text, distance)` once for each pair within both strings' edit limits.

    `texts` has the columns `id`, `text` and `edits` (1 or 2), and its strings must be distinct. It
    is scanned several times, so `materialize` it first.
    """
    deletion_keys = materialize(generate_deletion_keys(texts))
    candidates = (
        deletion_keys.join(
            deletion_keys.withColumnRenamed("id", "other_id").hint("merge"), "key"
        )
        .where(F.col("id") < F.col("other_id"))
        .select("id", "other_id")
        .distinct()
    )
    pairs = lookup(candidates, "id", texts, "id", {"text": "text", "edits": "edits"})
    pairs = lookup(
        pairs, "other_id", texts, "id", {"other_text": "text", "other_edits": "edits"}
    )
    distance = F.levenshtein("text", "other_text", MAX_EDITS)
    return (
        pairs.withColumn("distance", distance)
        .where(F.col("distance").between(1, F.least("edits", "other_edits")))
        .select("text", "other_text", "distance")
    )


def generate_deletion_keys(texts: DataFrame) -> DataFrame:
    """Return one row per `id` and deletion key. Deleting at an out-of-range position is a no-op."""
    text, first_pos = F.col("text"), F.col("first")
    # When the common prefix and suffix overlap, the two characters to delete are adjacent.
    second_positions = F.filter(
        F.array_append("from_back", first_pos + 1), lambda pos: pos > first_pos
    )
    return (
        texts.join(_find_branch_positions(repartition_small_scan(texts)), "id")
        .withColumn("first", F.explode(F.array_append("from_front", 0)))
        .withColumn(
            "second", F.when(F.col("edits") > 1, second_positions).otherwise(F.array())
        )
        .withColumn("second", F.explode(F.array_append("second", 0)))
        .select(
            "id",
            F.xxhash64(
                _delete_char_at(_delete_char_at(text, F.col("second")), first_pos)
            ).alias("key"),
        )
        .distinct()
    )


def _find_branch_positions(texts: DataFrame) -> DataFrame:
    """Return the 1-based prefix (`from_front`) and suffix (`from_back`) branch positions per `id`."""
    is_reversed = F.col("is_back")
    step = F.col("step")
    prefixes = (
        texts.withColumn("is_back", F.explode(F.lit([False, True])))
        .withColumn(
            "text", F.when(is_reversed, F.reverse("text")).otherwise(F.col("text"))
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.length("text") + 1)))
        .select(
            "id",
            "is_back",
            F.when(is_reversed, F.length("text") + 1 - step)
            .otherwise(step)
            .alias("place"),
            F.xxhash64("is_back", F.left("text", step - 1)).alias("so_far"),
            F.ascii(F.substr("text", step, F.lit(1))).alias("next"),
        )
    )
    branch_flags = prefixes.groupBy("so_far").agg(
        (F.min("next") < F.max("next")).alias("forks")
    )
    branches = prefixes.join(
        materialize(branch_flags.where("forks").drop("forks")), "so_far", "left_semi"
    )
    return branches.groupBy("id").agg(
        F.collect_list(F.when(~is_reversed, F.col("place"))).alias("from_front"),
        F.collect_list(F.when(is_reversed, F.col("place"))).alias("from_back"),
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))
