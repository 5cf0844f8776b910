"""Streaming reader for ZIP archives.

The standard library starts by reading the central directory at the end of the archive. A task
receives a large archive's blocks only once and in order, so this reader uses the central directory
only to validate what it has already read.
"""

import re
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, ZIP_STORED

from dockhand.sources.dialects import (
    BAD_COMPRESSION,
    OTHER_COMPRESSION,
    UnreadableFileError,
)

# Unpacks the flags, compression method, compressed size, file name length and extra field length.
_LOCAL_FILE_HEADER = struct.Struct("<6x2H8xL4x2H")
_IS_ENCRYPTED, _SIZES_FOLLOW = 1, 8
# The ZIP64 size sentinel, and the tag of the extra field that holds the actual 64-bit sizes.
_LARGE_SIZE, _LARGE_SIZES_TAG = 0xFFFFFFFF, 1

# A member is followed by a data descriptor if its header omits the CRC and sizes, then by the next
# member or the central directory. The latter holds the CRC and ends with a length-prefixed comment.
_DATA_DESCRIPTOR_PATTERN = rb"(?s)(?:(?:PK\x07\x08)?(?:.{12}|.{20}))??"
_NEXT_MEMBER_PATTERN = re.compile(_DATA_DESCRIPTOR_PATTERN + rb"PK\x03\x04")
_CENTRAL_DIRECTORY_PATTERN = re.compile(
    _DATA_DESCRIPTOR_PATTERN
    + rb"PK\x01\x02.{12}(?P<crc>.{4}).*?PK\x05\x06.{16}(?P<length>..)(?P<comment>.*)"
)
# Exceeds the maximum central directory size of a single-member archive.
_TAIL_BYTES = 1 << 19


def extract_single_member(archive: BinaryIO, chunk_size: int) -> Iterator[bytes]:
    """Yield the content of the archive's only member in chunks of at most `chunk_size` bytes.

    Raises `UnreadableFileError` if the archive is corrupt, is encrypted or has multiple members, or
    if the member is neither deflated nor stored with a known size.
    """
    flags, method, size, name_length, extra_length = _LOCAL_FILE_HEADER.unpack(
        archive.read(_LOCAL_FILE_HEADER.size)
    )
    extra = archive.read(name_length + extra_length)[name_length:]
    size = _parse_zip64_size(extra) if size == _LARGE_SIZE else size
    is_stored = method == ZIP_STORED and (size or not flags & _SIZES_FOLLOW)
    if flags & _IS_ENCRYPTED or not (is_stored or method == ZIP_DEFLATED):
        raise UnreadableFileError(OTHER_COMPRESSION)

    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    while size if is_stored else not decompressor.eof:
        if is_stored:
            chunk = raw_bytes = archive.read(min(size, chunk_size))
            size -= len(chunk)
        else:
            raw_bytes = decompressor.unconsumed_tail or archive.read(chunk_size)
            chunk = decompressor.decompress(raw_bytes, chunk_size)
        if not raw_bytes:
            raise UnreadableFileError(BAD_COMPRESSION)
        crc = zlib.crc32(chunk, crc)
        yield chunk
    _validate_central_directory(
        decompressor.unused_data + archive.read(_TAIL_BYTES), crc
    )


def _parse_zip64_size(extra: bytes) -> int:
    while True:
        tag, length = struct.unpack_from("<2H", extra)
        if tag == _LARGE_SIZES_TAG:
            return struct.unpack_from("<12xQ", extra)[0]
        extra = extra[4 + length :]


def _validate_central_directory(tail: bytes, crc: int) -> None:
    if _NEXT_MEMBER_PATTERN.match(tail):
        raise UnreadableFileError(OTHER_COMPRESSION)
    directory = _CENTRAL_DIRECTORY_PATTERN.fullmatch(tail)
    if (
        directory is None
        or int.from_bytes(directory["crc"], "little") != crc
        or int.from_bytes(directory["length"], "little") != len(directory["comment"])
    ):
        raise UnreadableFileError(BAD_COMPRESSION)
