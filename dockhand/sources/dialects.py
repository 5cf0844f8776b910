"""The loader's two supported CSV dialects and its file rejection reasons."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# In priority order: if several reasons apply, the first is reported.
REJECTION_REASONS = (
    "unsupported compression",
    "broken compression",
    "record too long",
    "empty file",
    "unexpected header",
    "broken quoting",
    "wrong number of fields",
    "unreadable value",
)
OTHER_COMPRESSION, BAD_COMPRESSION, LONG_RECORD, EMPTY = REJECTION_REASONS[:4]
OTHER_HEADER, BROKEN_QUOTING, WRONG_WIDTH, UNREADABLE = REJECTION_REASONS[4:]


class UnreadableFileError(Exception):
    """Raised when a task cannot read a file. The message is one of `REJECTION_REASONS`."""


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect defined by regexes. Possessive quantifiers keep matching time linear."""

    # Patterns for the contents of a quoted field and for an unquoted field.
    quoted: str
    bare: str
    record_break: str
    # Inside quotes, this character makes the next one literal.
    escape: str
    null_fields: tuple[str, ...]
    # If False, the header is the first line, regardless of its content.
    header_is_record: bool
    delimiter: str = ","

    @property
    def field(self) -> str:
        return f'(?>"{self.quoted}"|{self.bare})'

    @property
    def separator(self) -> str:
        return rf"(?:\Q{self.delimiter}\E)"

    @property
    def header(self) -> str:
        return (
            f"(?:\N{BOM})?+{self.record()}" if self.header_is_record else r"[^\r\n]*+"
        )

    @property
    def open_record(self) -> str:
        """The pattern for a partial record that ends inside a quoted field."""
        return f'(?:{self.field}{self.separator})*+"{self.quoted}'

    def record(self, width: int | None = None) -> str:
        """Return the pattern for a record with `width` fields, or any number if None."""
        quantifier = "*+" if width is None else f"{{{width - 1}}}+"
        return f"{self.field}(?:{self.separator}{self.field}){quantifier}"

    def value(self, field: Column) -> Column:
        """Unquote and unescape a well-formed field, converting null markers to null."""
        unquoted = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.regexp_replace(unquoted, f"(?s){re.escape(self.escape)}(.)", "$1")
        return (
            F.when(field.isin(*self.null_fields), None)
            .when(~field.startswith('"'), field)
            .when(unquoted.contains(self.escape), unescaped)
            .otherwise(unquoted)
        )

    def first_record(self, text: Column) -> Column:
        """Return the values of the first record, or an empty array if it is malformed."""
        prefixed = F.regexp_replace(text, "\\A\N{BOM}?+", f"\\{self.delimiter}")
        record = F.regexp_extract(
            prefixed, rf"(?s)\A(?:{self.separator}{self.field})++(?![^\r\n])", 0
        )
        fields = F.regexp_extract_all(
            record, F.lit(f"(?s){self.separator}({self.field})")
        )
        return F.transform(fields, self.value)


EXTRACT_DIALECT = Dialect(
    quoted=r'(?:[^"\\]++|\\.)*+',
    bare="",
    record_break=r"\r?\n",
    escape="\\",
    null_fields=("",),
    header_is_record=False,
)
FLAT_FILE = Dialect(
    quoted='(?:[^"]++|"")*+',
    bare=r'[^",\r\n]*+',
    record_break=r"(?:\r?\n)++",
    escape='"',
    null_fields=("", '""'),
    header_is_record=True,
)
