"""Test decompression: round trips for every format, bounded chunk sizes and corruption detection.

All corrupt files in these tests are synthetic.
"""

import bz2
import gzip
import io
import lzma
import random
import zipfile

import pyarrow as pa
import pytest
import zstandard

from dockhand.sources.compression import is_packed, decompress_file
from dockhand.sources.dialects import UnreadableFileError

TEXT = "".join(f"{n},{n**5:x}\n" for n in range(60)).encode()


class NonSeekableStream(io.BytesIO):
    """A stream that prevents writers from seeking back to update a header."""

    def seek(self, *args):
        raise OSError


def zipped(
    *texts: bytes, method=zipfile.ZIP_DEFLATED, target=io.BytesIO, large=False
) -> bytes:
    buffer = target()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.comment = b"nightly"
        for index, text in enumerate(texts):
            with archive.open(f"{index}.csv", "w", force_zip64=large) as member:
                member.write(text)
    return buffer.getvalue()


def lz4(text: bytes) -> bytes:
    return pa.compress(text, "lz4", asbytes=True)


# Compressors whose output includes a checksum.
CHECKSUMMED_COMPRESSORS = {
    "gzip": gzip.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstandard": zstandard.ZstdCompressor(write_checksum=True).compress,
    "zip": zipped,
}
COMPRESSORS = CHECKSUMMED_COMPRESSORS | {"lz4": lz4}


def decompress_chunks(packed: bytes, chunk_bytes: int = 1 << 20) -> list[bytes]:
    chunks = (packed[i : i + chunk_bytes] for i in range(0, len(packed), chunk_bytes))
    return list(decompress_file(packed, chunks))


def outcome(packed: bytes, chunk_bytes: int = 1 << 20) -> bytes | str:
    try:
        return b"".join(decompress_chunks(packed, chunk_bytes))
    except UnreadableFileError as error:
        return str(error)


@pytest.mark.parametrize("name", COMPRESSORS)
def test_arbitrary_bytes_round_trip(name):
    random_bytes = random.Random(1).randbytes((1 << 20) + 5)
    for payload in (
        b"",
        b"\n",
        TEXT,
        zipped(TEXT),
        random_bytes,
        random_bytes[: 1 << 20],
    ):
        compressed = COMPRESSORS[name](payload)
        assert is_packed(compressed) and outcome(compressed, 4099) == payload


@pytest.mark.parametrize("name", COMPRESSORS)
@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 20])
def test_highly_compressed_file_decompresses_in_bounded_chunks(name, chunk_bytes):
    half_payload = b"0" * (5 << 20)
    compressed = (
        zipped(half_payload * 2)
        if name == "zip"
        else COMPRESSORS[name](half_payload) * 2
    )
    sizes = list(map(len, decompress_chunks(compressed, chunk_bytes)))
    assert (sum(sizes), max(sizes) <= 1 << 20) == (10 << 20, True)


@pytest.mark.parametrize("name", COMPRESSORS)
def test_rejects_truncated_files_and_trailing_bytes(name):
    data = COMPRESSORS[name](TEXT)
    corrupted = [data[:end] for end in range(10, len(data))] + [
        data + b"?",
        data + TEXT,
    ]
    assert set(map(outcome, corrupted)) == {"broken compression"}


@pytest.mark.parametrize("name", CHECKSUMMED_COMPRESSORS)
def test_single_byte_corruption_never_returns_wrong_data(name):
    data = CHECKSUMMED_COMPRESSORS[name](TEXT)
    corrupted = (
        data[:i] + bytes([byte ^ 5]) + data[i + 1 :] for i, byte in enumerate(data)
    )
    assert set(map(outcome, corrupted)) <= {
        TEXT,
        "broken compression",
        "unsupported compression",
    }


def test_zstandard_allows_leading_skippable_frame():
    skippable_frame = b"\x50\x2a\x4d\x18\x04\x00\x00\x00note"
    assert outcome(skippable_frame + COMPRESSORS["zstandard"](TEXT)) == TEXT


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize(
    "layout",
    [{}, {"target": NonSeekableStream}, {"method": zipfile.ZIP_STORED}],
    ids=["file", "pipe", "stored"],
)
def test_all_zip_layouts_require_exactly_one_member(layout, large):
    single_zip = zipped(TEXT, large=large, **layout)
    multi_zip = zipped(TEXT, b"", large=large, **layout)
    assert outcome(single_zip, 3) == TEXT
    assert outcome(multi_zip) == "unsupported compression"
    assert outcome(single_zip + single_zip) == "broken compression"
    assert {outcome(single_zip[:end]) for end in range(4, len(single_zip))} == {
        "broken compression"
    }


def test_rejects_non_streamable_zip_archives():
    valid_zip = zipped(TEXT)
    unsupported_zips = [
        zipped(),
        zipped(TEXT, method=zipfile.ZIP_LZMA),
        zipped(TEXT, method=zipfile.ZIP_STORED, target=NonSeekableStream),
        valid_zip[:6] + b"\x01" + valid_zip[7:],
    ]
    assert all(map(is_packed, unsupported_zips))
    assert set(map(outcome, unsupported_zips)) == {"unsupported compression"}
