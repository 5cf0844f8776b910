"""Streaming decompression of a file within a task, in bounded chunks.

Formats are detected by magic bytes, never by file name. Unsupported formats are detected too,
because a small compressed file could otherwise be mistaken for a header with no records.
"""

import bz2
import io
import lzma
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa

from dockhand.sources.dialects import (
    BAD_COMPRESSION,
    OTHER_COMPRESSION,
    UnreadableFileError,
)
from dockhand.sources.zip_archives import extract_single_member

_PART_BYTES = 1 << 20
# Four times the memory needed to decompress the highest xz preset.
_XZ_MEMORY_BYTES = 1 << 28


class _GzipDecompressor:
    """A gzip decompressor that buffers unconsumed input, like the bzip2 and xz decompressors."""

    def __init__(self) -> None:
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self.needs_input = True
        self.eof = False
        self.unused_data = b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        decompressed = self._inflater.decompress(
            self._inflater.unconsumed_tail + data, max_length
        )
        self.needs_input = len(decompressed) < max_length
        self.eof, self.unused_data = self._inflater.eof, self._inflater.unused_data
        return decompressed


class _ChunkReader(io.RawIOBase):
    """A non-seekable file-like reader over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self._waiting = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        pending = self._waiting or memoryview(next(self._chunks, b""))
        count = min(len(buffer), len(pending))
        buffer[:count], self._waiting = pending[:count], pending[count:]
        return count


def _decompress_members(start: Callable, chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = start()
    for chunk in chunks:
        while chunk or not (decompressor.eof or decompressor.needs_input):
            decompressor = start() if decompressor.eof else decompressor
            yield decompressor.decompress(chunk, _PART_BYTES)
            chunk = decompressor.unused_data if decompressor.eof else b""
    if not decompressor.eof:
        raise UnreadableFileError(BAD_COMPRESSION)


def _decompress_frames(codec: str, chunks: Iterable[bytes]) -> Iterator[bytes]:
    stream = pa.CompressedInputStream(io.BufferedReader(_ChunkReader(chunks)), codec)
    return iter(partial(stream.read, _PART_BYTES), b"")


def _decompress_zip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    return extract_single_member(io.BufferedReader(_ChunkReader(chunks)), _PART_BYTES)


_xz_decompressor = partial(lzma.LZMADecompressor, lzma.FORMAT_XZ, _XZ_MEMORY_BYTES)

# Magic bytes of gzip, bzip2, xz, Zstandard, LZ4 and zip files.
_DECOMPRESSORS = {
    rb"\x1f\x8b": partial(_decompress_members, _GzipDecompressor),
    rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)": partial(
        _decompress_members, bz2.BZ2Decompressor
    ),
    rb"\xfd7zXZ\x00": partial(_decompress_members, _xz_decompressor),
    rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18": partial(_decompress_frames, "zstd"),
    rb"\x04\x22\x4d\x18": partial(_decompress_frames, "lz4"),
    rb"PK\x03\x04": _decompress_zip,
}
# Magic bytes of 7z, RAR, Unix compress and framed Snappy files, and empty and split zip archives.
_UNSUPPORTED_SIGNATURES = (
    rb"7z\xbc\xaf\x27\x1c",
    rb"Rar!\x1a\x07",
    rb"\x1f\x9d",
    rb"\xff\x06\x00\x00sNaPpY",
    rb"PK(?:\x05\x06|\x07\x08)",
)


def is_packed(opening: bytes) -> bool:
    """Return whether a file's leading bytes match a known compression signature."""
    return any(
        re.match(signature, opening)
        for signature in (*_DECOMPRESSORS, *_UNSUPPORTED_SIGNATURES)
    )


def decompress_file(opening: bytes, chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a file and verify its checksums, detecting the format from `opening`.

    `chunks` must cover the entire file, including the leading bytes in `opening`. Concatenated
    members are supported, but a zip archive must contain a single file. Corrupt or unsupported
    input raises `UnreadableFileError`. Zstandard and LZ4 have checksums only if the writer
    enabled them.
    """
    decompress = next(
        (
            handler
            for signature, handler in _DECOMPRESSORS.items()
            if re.match(signature, opening)
        ),
        None,
    )
    if decompress is None:
        raise UnreadableFileError(OTHER_COMPRESSION)
    try:
        yield from decompress(chunks)
    except (zlib.error, OSError, lzma.LZMAError, struct.error) as error:
        raise UnreadableFileError(BAD_COMPRESSION) from error
