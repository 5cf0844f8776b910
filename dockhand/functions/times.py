"""Helpers for timezone-naive source timestamps. None depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column

# Matches yyyy-MM-dd HH:mm:ss, the timestamp format used in extracts. Year 0 is invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would interpret the value in the system time zone."""
    if time.tzinfo is not None:
        raise ValueError(f"{time} has a zone, but source times have none")
    return F.expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


def timestamp_to_text(time: ColumnOrName) -> Column:
    """Format a timestamp or date as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(column(time).cast("timestamp_ntz").cast("string"), ".", 1)


def text_to_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`. Return null for other formats or invalid timestamps."""
    text = column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def whole_seconds(time: ColumnOrName) -> Column:
    """Truncate a timestamp to seconds. The fractional part is the same in every time zone."""
    time = column(time).cast("timestamp_ntz")
    microseconds = F.pmod(F.unix_micros(time.cast("timestamp_ltz")), 1_000_000)
    return time - microseconds * F.expr("INTERVAL 1 MICROSECOND")


def cast_to_date(time: ColumnOrName) -> Column:
    return column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(cast_to_date(time), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(cast_to_date(end), cast_to_date(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, truncated to an integer."""
    return (column(end) - column(start)).cast("bigint")
