"""Execution of user-supplied SQL over DataFrames."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dockhand.functions.times import timestamp_ntz_literal


def query(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], **parameters: Any
) -> DataFrame:
    """Run a single query that references `tables` by name and parameters as `:name`.

    Tables are bound as common table expressions around the query. This hides them from other
    queries in the session and makes any DDL or DML statement a syntax error.
    """
    body = sql.strip().removesuffix(";")
    sql_args = {
        name: timestamp_ntz_literal(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    if not tables:
        return spark.sql(f"SELECT * FROM ({body}\n)", sql_args)
    placeholders = {name: f"table_{index}" for index, name in enumerate(tables)}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in placeholders.items()
    )
    body = body.replace("{", "{{").replace("}", "}}")
    table_args = {placeholders[name]: df for name, df in tables.items()}
    return spark.sql(f"WITH {ctes} SELECT * FROM ({body}\n)", sql_args, **table_args)
