"""Duplicate vendor detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.text import ascii_lower, keep_alphanumeric
from dockhand.operators.components import connected_components
from dockhand.operators.joins import lookup
from dockhand.operators.similarity import find_similar_text_pairs
from dockhand.runtime import materialize
from dockhand.sources.tables import Source, open_source

# Identifiers that are too short or too widely shared are treated as placeholders, such as `n/a`.
MIN_IDENTIFIER_LENGTH = 7
MAX_VENDORS_PER_IDENTIFIER = 50

# Minimum name lengths for matching at all, and for allowing an edit distance of 2.
MIN_NAME_LENGTH = 10
MIN_NAME_LENGTH_FOR_TWO_EDITS = 20

VENDORS_PER_BLOCK = 100


def duplicate_vendor_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group vendors that share a tax number, email or phone, directly or transitively.

    Vendors sharing an identifier are linked to the one with the lowest id, avoiding pairwise edges.
    """
    vendors = open_source(spark, source)["vendor_master"]
    identifier_cols = {
        "tax": ascii_lower(keep_alphanumeric("taxidnum")),
        "phone": F.regexp_replace("phone", r"\D+", ""),
        "email": ascii_lower(F.regexp_replace("email", r"[ \t\r\n]+", "")),
    }
    identifiers = (
        vendors.withColumns(identifier_cols)
        .unpivot("vendor_id", list(identifier_cols), "kind", "identifier")
        .where(F.length("identifier") >= MIN_IDENTIFIER_LENGTH)
    )
    shared_identifiers = (
        identifiers.groupBy("kind", "identifier")
        .agg(F.min("vendor_id").alias("first_holder"), F.count("*").alias("holders"))
        .where(F.col("holders").between(2, MAX_VENDORS_PER_IDENTIFIER))
    )
    edges = identifiers.join(materialize(shared_identifiers), ["kind", "identifier"])
    components = materialize(connected_components(edges, "vendor_id", "first_holder"))
    sizes = materialize(components.groupBy("component").count())
    lookup_cols = {"component": "component", "size": "count"}
    return lookup(
        vendors, "vendor_id", components.join(sizes, "component"), "node", lookup_cols
    ).select(
        "vendor_id",
        F.coalesce("component", "vendor_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def similar_vendor_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return all vendor pairs with an exact or fuzzy name match, ignoring case and punctuation.

    Names are deduplicated first, so each is compared once however many vendors share it.
    """
    normalized_name = ascii_lower(keep_alphanumeric("name")).alias("text")
    vendors = open_source(spark, source)["vendor_master"].select(
        "vendor_id", normalized_name
    )
    vendors = vendors.where(F.length("text") >= MIN_NAME_LENGTH)
    names = materialize(
        vendors.groupBy("text")
        .agg(F.min("vendor_id").alias("id"), F.count("*").alias("bearers"))
        .withColumn(
            "edits",
            F.when(F.length("text") >= MIN_NAME_LENGTH_FOR_TWO_EDITS, 2).otherwise(1),
        )
    )
    shared_names = names.where(F.col("bearers") > 1)
    exact_matches = shared_names.select(
        "text", F.col("text").alias("other_text"), F.lit(0).alias("distance")
    )
    fuzzy_matches = find_similar_text_pairs(names.select("id", "text", "edits"))
    pairs = _expand_to_vendor_pairs(
        fuzzy_matches.unionByName(exact_matches), vendors, names
    )
    return pairs.where(
        (F.col("distance") > 0) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("vendor_id"),
        F.greatest("one", "other").alias("other_vendor_id"),
        "distance",
    )


def _expand_to_vendor_pairs(
    name_pairs: DataFrame, vendors: DataFrame, names: DataFrame
) -> DataFrame:
    """Expand name pairs into vendor id pairs, in the columns `one` and `other`.

    Common names are salted into blocks to spread the skewed join across tasks.
    """
    skewed_names = names.where(F.col("bearers") > VENDORS_PER_BLOCK)
    lookup_cols = {"blocks": F.ceil(F.col("bearers") / VENDORS_PER_BLOCK)}
    num_blocks = F.coalesce("blocks", F.lit(1))
    right = lookup(vendors, "text", skewed_names, "text", lookup_cols).select(
        F.col("text").alias("other_text"),
        F.pmod(F.xxhash64("vendor_id"), num_blocks).alias("block"),
        F.col("vendor_id").alias("other"),
    )
    left = lookup(name_pairs, "other_text", skewed_names, "text", lookup_cols)
    left = lookup(left, "text", vendors, "text", {"one": "vendor_id"}, required=True)
    left = left.withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    # Set the partition count explicitly, or Spark would coalesce the small input into one task.
    num_partitions = int(vendors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["other_text", "block"]
    return (
        left.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(right, join_keys)
    )
