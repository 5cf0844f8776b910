"""Jobs that read and rewrite delivered flat files outside the load pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockhand.operators.projection import ConstantColumn, insert_constants
from dockhand.plans.purchasing import CUSTOM_FORM, CUSTOM_FORM_HEADER
from dockhand.plans.warehouse import Warehouse
from dockhand.sources.delivered import parse_flat_files
from dockhand.sources.extracts import ExtractFormat
from dockhand.sources.tables import Source, open_source
from dockhand.storage import Location

KNOWN_HEADERS = {CUSTOM_FORM.name: CUSTOM_FORM_HEADER}

# Default constant columns added to the custom forms.
FORM_CONSTANTS = (
    ConstantColumn("column_2", "Column_2", position=1),
    ConstantColumn("last_column", "Last_column"),
)


def flat_file_ingest(
    spark: SparkSession, source: Source, name: str = CUSTOM_FORM.name
) -> DataFrame:
    """Read the valid flat files for `name` into string columns named by the expected header."""
    files = open_source(spark, source)["landed_files"]
    return parse_flat_files(files, name, KNOWN_HEADERS.get(name)).records()


def constant_column_insert(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    constants: Sequence[ConstantColumn] = FORM_CONSTANTS,
) -> DataFrame:
    """Rewrite the valid custom-form files as one CSV table with constant columns added."""
    files = open_source(spark, source)["landed_files"]
    forms = parse_flat_files(files, CUSTOM_FORM.name, CUSTOM_FORM_HEADER).records()
    export_df = insert_constants(forms, constants)
    folder = Warehouse(spark, target).new_export_folder(CUSTOM_FORM.name)
    ExtractFormat().write(export_df, folder)
    return ExtractFormat().read(spark, export_df.schema, folder)
