"""String cleaning and concatenation helpers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column

# Sentinel string that some sources use for a missing value.
NULL_TOKEN = "null"


def newlines_to_space(text: ColumnOrName) -> Column:
    """Replace each CR and LF with a space, so CRLF becomes two spaces."""
    return _replace_line_breaks(text, carriage_return=" ", line_feed=" ")


def newlines_delete(text: ColumnOrName) -> Column:
    """Remove every CR and LF, even if this joins adjacent words."""
    return _replace_line_breaks(text, carriage_return="", line_feed="")


def newlines_keep(text: ColumnOrName, prefix: str = "") -> Column:
    """Preserve each CR and LF, prepending `prefix` for consumers that need them escaped."""
    if not prefix:
        return column(text)
    return _replace_line_breaks(
        text, carriage_return=prefix + "\r", line_feed=prefix + "\n"
    )


def has_line_break(text: ColumnOrName) -> Column:
    return column(text).contains("\r") | column(text).contains("\n")


def first_line(text: ColumnOrName) -> Column:
    """Return the text before the first CR or LF."""
    return F.substring_index(F.substring_index(column(text), "\n", 1), "\r", 1)


def without_null_token(text: ColumnOrName) -> Column:
    """Replace the exact string `null` with NULL."""
    return F.nullif(column(text), F.lit(NULL_TOKEN))


def repair_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(column(content).cast("string"))


def code_label(
    code: ColumnOrName, name: ColumnOrName, *, null_as_empty: bool = False
) -> Column:
    """Build a `code name` label. A null part makes it null unless `null_as_empty` is set."""
    parts = [column(code), column(name)]
    if null_as_empty:
        parts = [F.coalesce(part, F.lit("")) for part in parts]
    return F.concat(parts[0], F.lit(" "), parts[1])


def person_name(
    first: ColumnOrName, last: ColumnOrName, separator: str = " "
) -> Column:
    """Concatenate first and last name, skipping any null part and its separator."""
    return F.concat_ws(separator, column(first), column(last))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, so Unicode case mapping cannot produce a keyword."""
    return F.translate(column(text), string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(column(text), string.ascii_uppercase, string.ascii_lowercase)


def keep_alphanumeric(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits, for comparisons that ignore spacing and punctuation."""
    return F.regexp_replace(column(text), "[^A-Za-z0-9]+", "")


def _replace_line_breaks(
    text: ColumnOrName, carriage_return: str, line_feed: str
) -> Column:
    replaced = F.replace(column(text), F.lit("\r"), F.lit(carriage_return))
    return F.replace(replaced, F.lit("\n"), F.lit(line_feed))
