"""Recipes for cleaning, formatting and concatenating column values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.exchange.vendor_extracts import FIELDS, VENDORS
from dockhand.functions import numbers, text, times
from dockhand.functions.columns import column
from dockhand.operators.joins import lookup
from dockhand.sources.delivered import select_extract_files
from dockhand.sources.strict_csv import StrictReader
from dockhand.sources.tables import Source, open_source, get_setup_list


def one_line_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Replace each CR and LF in vendor addresses with a space, for line-based consumers."""
    address = text.newlines_to_space("billaddress").alias("billaddress")
    return open_source(spark, source)["vendor_master"].select("vendor_id", address)


def unbroken_memos(spark: SparkSession, source: Source) -> DataFrame:
    """Remove line breaks from each document version's memo, as fact extracts do."""
    versions = open_source(spark, source)["transaction_versions"]
    memo = text.newlines_delete("memo").alias("memo")
    return versions.select("transaction_id", "visible_at", memo)


def addresses_with_marked_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return location addresses both unchanged and with each CR and LF backslash-escaped."""
    return open_source(spark, source)["locations"].select(
        "location_id",
        text.newlines_keep("address").alias("address"),
        text.newlines_keep("address", prefix="\\").alias("marked_address"),
    )


def printed_document_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Format each document version's keys as plain digits, regardless of numeric type."""
    keys = ("transaction_id", "entity_id", "created_from_id")
    versions = open_source(spark, source)["transaction_versions"]
    return versions.select(*(numbers.id_to_text(key).alias(key) for key in keys))


def printed_document_times(spark: SparkSession, source: Source) -> DataFrame:
    """Format each document version's timestamps in 24-hour time with second precision."""
    timestamp_cols = ("visible_at", "trandate", "date_last_modified")
    formatted = (times.timestamp_to_text(name).alias(name) for name in timestamp_cols)
    return open_source(spark, source)["transaction_versions"].select(
        "transaction_id", *formatted
    )


def delivered_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivered vendor record's `date_last_modified`, both raw and parsed if valid.

    Reading all fields as strings first reveals which values prevent a file from loading.
    """
    files = select_extract_files(open_source(spark, source)["landed_files"], VENDORS)
    records = (
        StrictReader(dict.fromkeys(FIELDS, column)).parse(files).records("file_path")
    )
    parsed_time = times.text_to_timestamp("date_last_modified").alias("time")
    return records.select(
        "file_path", F.col("date_last_modified").alias("printed"), parsed_time
    )


def income_account_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each item's income account as `number name`, in strict and null-as-empty variants."""
    tables = open_source(spark, source)
    labels = {
        "label": text.code_label("code", "full_name"),
        "lenient_label": text.code_label("code", "full_name", null_as_empty=True),
    }
    accounts = get_setup_list(tables, "ACCOUNTS")
    items = lookup(
        tables["item_master"], "income_account_id", accounts, "list_id", labels
    )
    return items.select("item_id", *labels)


def employee_names(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each employee's first and last name, with and without a space."""
    return open_source(spark, source)["employees"].select(
        "employee_id",
        text.person_name("firstname", "lastname").alias("spaced_name"),
        text.person_name("firstname", "lastname", separator="").alias("joined_name"),
    )


def readable_files(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each landed file as UTF-8, replacing invalid bytes with U+FFFD."""
    files = open_source(spark, source)["landed_files"]
    return files.select("file_path", text.repair_utf8("content").alias("text"))
