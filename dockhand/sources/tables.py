"""Access to source system tables by name."""

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from dockhand.operators.filters import equal_to
from dockhand.storage import Location

Tables = Mapping[str, DataFrame]

# Job input: a directory of `<table>.parquet` datasets, or a mapping of table names to DataFrames.
Source = Location | Tables


class LazyTables(dict[str, DataFrame]):
    """Loads each table on first access, so an unavailable table fails only its consumers."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        super().__init__()
        self._open_table = open_table
        self._opening: dict[str, Lock] = {}

    def __missing__(self, name: str) -> DataFrame:
        with self._opening.setdefault(name, Lock()):
            if name not in self:
                self[name] = self._open_table(name)
        return self[name]


def open_source(spark: SparkSession, source: Source) -> Tables:
    if isinstance(source, Mapping):
        return source
    return LazyTables(lambda name: spark.read.parquet(f"{source}/{name}.parquet"))


def get_setup_list(tables: Tables, name: str) -> DataFrame:
    """Return one of the small lookup tables stored in `setup_lists`, keyed by `list_id`."""
    return tables["setup_lists"].where(equal_to(list_name=name))
