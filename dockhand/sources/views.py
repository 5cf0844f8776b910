"""Spark catalog views over the current versions of stored tables."""

from pyspark.sql.types import StructType

from dockhand.functions.columns import quoted
from dockhand.sources.stored import StoredTable
from dockhand.storage import StoragePath


def create_schema(name: str, folder: StoragePath) -> None:
    location = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
    folder.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} LOCATION '{location}'"
    )


def define_view(schema_name: str, table: StoredTable, columns: StructType) -> None:
    """Create or replace a view named after the table. It is empty if no version is published."""
    version = table.current()
    available_columns, source_sql = [], "WHERE false"
    if version and version.parts:
        path_glob = f"{table.folder.qualified()}/{{{','.join(version.parts.values())}}}"
        available_columns, source_sql = (
            columns.names,
            f"FROM parquet.{quoted(path_glob)}",
        )
        # After schema evolution, older files lack the added columns.
        if version.notes.get("was_widened"):
            source_sql += " WITH (mergeSchema = true)"
            available_columns = table.spark.sql(f"SELECT * {source_sql}").columns
    null_prefixes = {
        field.name: f"NULL::{field.dataType.simpleString()} AS " for field in columns
    }
    select_exprs = (
        ("" if name in available_columns else prefix) + quoted(name)
        for name, prefix in null_prefixes.items()
    )
    query = f"SELECT {', '.join(select_exprs)} {source_sql}"
    view_name = f"{quoted(schema_name)}.{quoted(table.folder.name)}"
    table.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
