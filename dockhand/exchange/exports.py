"""Export jobs. Each writes extract files and returns a result read back from those files."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import first_matching_case
from dockhand.functions.times import timestamp_ntz_literal, whole_seconds
from dockhand.operators.filters import equal_to
from dockhand.operators.projection import (
    ConstantColumn,
    ColumnRole,
    insert_constants,
    normalize,
    union_all,
)
from dockhand.plans.periods import QUARTERS
from dockhand.plans.warehouse import Warehouse
from dockhand.runtime import (
    run_concurrently,
    materialize,
    create_small_dataframe,
    repartition_small_scan,
)
from dockhand.sources.documents import BILL, PURCHASE_ORDER
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.landing import LandingArea
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location

# Columns of the vendor extract for downstream systems, following the leading RunID column.
VENDOR_EXPORT = {
    "VENDOR_ID": ColumnRole.ID,
    "NAME": ColumnRole.MULTILINE,
    "BILLADDRESS": ColumnRole.MULTILINE,
    "ZIPCODE": ColumnRole.AS_IS,
    "COMMENTS": ColumnRole.MULTILINE,
    "DATE_LAST_MODIFIED": ColumnRole.TIME,
}

# Maps each entity in the document archive to its transaction type.
ARCHIVED_TYPES = {"PURCHASE_ORDERS": PURCHASE_ORDER, "BILLS": BILL}


def csv_extract_write(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    run_id: int = 1,
    delimiter: str = ",",
) -> DataFrame:
    """Export all vendors as a CSV extract and return the raw text of each written record."""
    folder = Warehouse(spark, target).new_export_folder("VENDORS")
    vendors = normalize(open_source(spark, source)["vendor_master"], VENDOR_EXPORT)
    export_df = insert_constants(vendors, [ConstantColumn("RunID", run_id, position=0)])
    ExtractFormat(delimiter).write(export_df, folder)

    # Quotes in values are escaped, so a newline followed by this prefix always starts a record.
    run_prefix = f'"{run_id}"{delimiter}'
    raw_records = spark.read.text(str(folder), lineSep="\n" + run_prefix)
    return raw_records.where(~F.col("value").startswith('"RunID"')).select(
        F.regexp_extract("value", r'\A"(-?\d+)"', 1)
        .try_cast("bigint")
        .alias("vendor_id"),
        F.concat(F.lit(run_prefix), F.btrim("value", F.lit("\n"))).alias("record"),
    )


def gzip_extract_round_trip(
    spark: SparkSession, source: Source, target: Location | None = None, run_id: int = 1
) -> DataFrame:
    """Land all document versions as a gzip extract and read it back by column position."""
    versions = open_source(spark, source)["transaction_versions"].select(
        "transaction_id",
        "transaction_type",
        "tranid",
        "entity_id",
        "external_ref_number",
        "memo",
        "billaddress",
        "total_amount",
        "exchange_rate",
        whole_seconds("trandate").alias("trandate"),
        whole_seconds("date_last_modified").alias("date_last_modified"),
    )
    landing = Warehouse(
        spark, target, extract_format=ExtractFormat(compression="gzip")
    ).landing
    return landing.read(
        [
            landing.land(
                "TRANSACTIONS", date.today(), run_id, repartition_small_scan(versions)
            )
        ]
    )


def run_partitioned_landing(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    run_times: Sequence[datetime] = QUARTERS,
    only_runs: Collection[int] | None = None,
    types: Mapping[str, str] = ARCHIVED_TYPES,
) -> DataFrame:
    """Archive order and bill versions, partitioned by run, and return counts per batch.

    Each version is assigned to the first run in which it is visible. Runs are numbered from 1.
    Rerunning with `only_runs` overwrites those runs and leaves the others unchanged.
    """
    landing = LandingArea(Warehouse(spark, target).folder / "archive")
    run_times_by_id = dict(enumerate(sorted(run_times), 1))
    partition_columns = {
        "for_entity": first_matching_case(
            {
                entity: equal_to(transaction_type=doc_type)
                for entity, doc_type in types.items()
            }
        ),
        "for_run": first_matching_case(
            {
                run_id: F.col("visible_at") < timestamp_ntz_literal(time)
                for run_id, time in run_times_by_id.items()
            }
        ),
    }
    versions = open_source(spark, source)["transaction_versions"]
    archive_df = versions.where(
        F.col("transaction_type").isin(*types.values())
    ).withColumns(partition_columns)
    run_ids = list(run_times_by_id if only_runs is None else only_runs)
    # Partition on disk once so each batch reads only its partition instead of the whole source.
    archive_df = materialize(
        archive_df.where(F.col("for_run").isin(run_ids)), list(partition_columns)
    )

    def land_batch(entity: str, run_id: int) -> None:
        batch_df = archive_df.where(equal_to(for_entity=entity, for_run=run_id)).drop(
            *partition_columns
        )
        landing.land(entity, run_times_by_id[run_id].date(), run_id, batch_df)

    run_concurrently(
        spark,
        [partial(land_batch, entity, run_id) for entity in types for run_id in run_ids],
    )
    return union_all(_batch_sizes(spark, landing, entity) for entity in types)


def _batch_sizes(spark: SparkSession, landing: LandingArea, entity: str) -> DataFrame:
    batches = landing.batches(entity)
    by_run = landing.read(batches).groupBy("run_id")
    counts = by_run.agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct("transaction_id").alias("documents"),
    )
    batch_metadata = [(entity, batch.run_id, batch.extract_date) for batch in batches]
    return (
        create_small_dataframe(
            spark, batch_metadata, "entity string, run_id int, extract_date date"
        )
        .join(counts, "run_id", "left")
        .fillna(0)
        .select("entity", "run_id", "extract_date", "landed_rows", "documents")
    )
