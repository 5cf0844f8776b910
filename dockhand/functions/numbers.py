"""Parsing and conversion of numeric ids and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column

MONEY = "decimal(28,2)"

# Matches a decimal number, capturing its integer digits, fractional digits and exponent.
_DECIMAL_PATTERN = r"\A[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"


def id_to_text(identifier: ColumnOrName) -> Column:
    """Format an id as plain digits, even if the source provides it as a float."""
    return column(identifier).cast("decimal(38,0)").cast("string")


def digits_to_integer(text: ColumnOrName, integer_type: str = "bigint") -> Column:
    """Parse a digits-only string as an integer. Return null for other input or on overflow."""
    text = column(text)
    return F.when(text.rlike(r"\A\d++\z"), text.try_cast(integer_type))


def text_to_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional exponent. Return null for other input."""
    text = column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def float_text_to_id(text: ColumnOrName) -> Column:
    """Parse a float-formatted id such as `1.0000012E7` losslessly. Return null for non-integers.

    The integer check inspects the digits because any numeric type would round a long fraction.
    """
    text = column(text)
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = F.length(
        F.regexp_extract(F.concat(integer_part, fraction), r"\A\d*[1-9]", 0)
    )
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("smallint"))
    is_integer = shift.isNotNull() & (
        last_nonzero_pos <= F.greatest(F.length(integer_part) + shift, F.lit(0))
    )
    parsed_id = text.try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_integer, parsed_id)


def money(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with scale 2, rounding half away from zero."""
    return column(amount).cast(MONEY)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert a floating-point amount to integer cents so that sums are order-independent."""
    return F.floor(column(amount) * 100 + 0.5)
