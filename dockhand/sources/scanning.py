"""Scan a single block or piece of a CSV file within a task.

JVM regexes incur overhead for every field they match. Arrow runs a dialect's patterns as RE2
automata instead, and well-formed text is then split with vectorized operations on its bytes.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dockhand.sources.dialects import (
    BROKEN_QUOTING,
    WRONG_WIDTH,
    Dialect,
    UnreadableFileError,
)

_QUOTE, _CR, _LF = b'"\r\n'


def matches_fully(text: bytes, pattern: str) -> bool:
    return pc.match_substring_regex(text, _to_anchored_re2(rf"{pattern}\z")).as_py()


def strip_prefix_pattern(text: bytes, pattern: str) -> bytes:
    """Remove a leading match of `pattern`, or return the text unchanged if there is none."""
    return pc.replace_substring_regex(text, _to_anchored_re2(pattern), "").as_py()


def split_records(piece: bytes, dialect: Dialect, width: int) -> pa.ListArray:
    """Split UTF-8 CSV text into a list of values per record, skipping the header.

    Raises `UnreadableFileError` for malformed quoting or a wrong field count.
    """
    if not matches_fully(
        piece, f"{dialect.header}(?:{dialect.record_break}{dialect.record()})*"
    ):
        raise UnreadableFileError(BROKEN_QUOTING)
    body = strip_prefix_pattern(piece, f"{dialect.header}(?:{dialect.record_break})?")
    if body and not body.endswith(b"\n"):
        body += b"\n"
    text = np.frombuffer(body, np.uint8)
    delimiter = dialect.delimiter.encode()

    is_unquoted, is_syntax = _compute_quote_masks(text, ord(dialect.escape))
    field_ends = np.flatnonzero(is_unquoted & ((text == delimiter[0]) | (text == _LF)))
    last_bytes = text[field_ends - 1 - (text[field_ends - 1] == _CR)]
    skips_blank_lines = matches_fully(b"\n\n", dialect.record_break)
    if skips_blank_lines:
        is_field = (text[field_ends] != _LF) | (last_bytes != _LF)
        field_ends = field_ends[is_field]
        last_bytes = last_bytes[is_field]
    record_offsets = np.append(0, np.flatnonzero(text[field_ends] == _LF) + 1)
    if (np.diff(record_offsets) != width).any():
        raise UnreadableFileError(WRONG_WIDTH)

    for byte in (*delimiter, _CR, _LF):
        is_syntax |= is_unquoted & (text == byte)
    is_data = ~is_syntax
    value_offsets = np.append(
        np.int32(0), np.cumsum(is_data, dtype=np.int32)[field_ends]
    )
    has_value = np.diff(value_offsets) > 0
    if '""' not in dialect.null_fields:
        has_value |= last_bytes == _QUOTE
    buffers = np.packbits(has_value, bitorder="little"), value_offsets, text[is_data]
    values = pa.Array.from_buffers(
        pa.string(), len(field_ends), list(map(pa.py_buffer, buffers))
    )
    return pa.ListArray.from_arrays(record_offsets, values)


def _compute_quote_masks(
    text: np.ndarray, escape: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the unquoted bytes and the quote or escape syntax in well-formed records."""
    is_syntax = text == _QUOTE
    if escape == _QUOTE:
        is_quoted = np.logical_xor.accumulate(is_syntax)
        # The second quote of an escaped pair ("") is a literal quote.
        is_syntax[1:] &= ~(is_quoted[1:] & is_syntax[:-1])
        return ~is_quoted, is_syntax
    escape_positions = np.flatnonzero(text == escape)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(escape_positions, prepend=-2) > 1, escape_positions, 0)
    )
    active_escapes = escape_positions[(escape_positions - run_starts) % 2 == 0]
    is_syntax[active_escapes + 1] = False
    is_quoted = np.logical_xor.accumulate(is_syntax)
    is_syntax[active_escapes] = True
    return ~is_quoted, is_syntax


def _to_anchored_re2(pattern: str) -> str:
    """Convert a pattern to RE2 syntax and anchor it at the start of the text.

    RE2 never backtracks, so it has no syntax for possessive quantifiers or atomic groups.
    """
    return r"(?s)\A" + re.sub(r"(?<=[*+?])\+", "", pattern).replace("(?>", "(?:")
