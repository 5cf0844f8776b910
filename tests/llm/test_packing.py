"""Tests for splitting documents into pieces and bin-packing the pieces into sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from dockhand.llm.packing import best_fit, pack, build_sequences, tokenize_into_pieces
from dockhand.llm.queries import packed_pieces
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def get_sequence_lengths(packed) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    seq_lengths = defaultdict(int)
    for seq_id, offset, length in to_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == seq_lengths[seq_id]
        seq_lengths[seq_id] += length
    return list(seq_lengths.values())


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_fullest_sequence_with_room(capacity):
    lengths, seq_lengths = (
        random.Random(capacity).choices(range(1, capacity + 1), k=1500),
        [],
    )
    for length, (seq_id, offset) in zip(lengths, best_fit(lengths, capacity)):
        assert offset == max(
            (used for used in seq_lengths if used + length <= capacity), default=0
        )
        seq_lengths += [0] * (offset == 0)
        assert seq_lengths[seq_id] == offset
        seq_lengths[seq_id] += length


def test_packs_longest_pieces_first(table):
    pieces = table(
        "name string, length int", ("a", 2), ("b", 3), ("c", 7), ("d", 8), ("e", 3)
    )
    assert to_sorted_rows(
        pack(pieces, capacity=10), "sequence_id", "offset", "name"
    ) == [
        *[(0, 0, "d"), (0, 8, "a")],
        *[(1, 0, "c"), (1, 7, "b")],
        (2, 0, "e"),
    ]


def test_shards_stay_balanced_and_densely_packed_with_many_duplicate_rows(table):
    lengths = [30] * 2000 + random.Random(1).choices(range(1, 70), k=4000)
    packed = pack(
        table("length int", *zip(lengths)), capacity=128, shard_pieces=1000
    ).toArrow()
    seq_lengths = get_sequence_lengths(packed)
    assert sum(seq_lengths) == sum(lengths) and max(seq_lengths) <= 128
    unsharded_ids = {
        seq_id for seq_id, _ in best_fit(sorted(lengths, reverse=True), 128)
    }
    assert len(seq_lengths) < len(unsharded_ids) + 6
    assert np.bincount(packed["sequence_id"].to_numpy() >> 32).max() < 1150


def test_sequences_preserve_all_token_ids(table, tokenizer, vocabulary):
    texts = [None, "", " a" * 15, " a" * 16, " a" * 31, prose(1, 300), "twice", "twice"]
    documents = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, *zip([1, 2, 3, 4, 5, None, 7, 7], texts))
    )
    output_cols = "piece start length ids offset sequence_id".split()
    documents = documents.selectExpr(
        "*", *(f"'stale' AS `{name}`" for name in output_cols)
    )
    packed = pack(
        tokenize_into_pieces(documents, vocabulary, end_id=50256, capacity=16),
        capacity=16,
    )
    assert (
        set(CONFLICTING_COLUMNS) < set(packed.columns)
        and max(get_sequence_lengths(packed)) == 16
    )
    sequences = dict(to_sorted_rows(build_sequences(packed), "sequence_id", "ids"))

    actual = defaultdict(list)
    placements = to_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    for doc_id, _, _, length, seq_id, offset in placements:
        actual[doc_id] += sequences[seq_id][offset : offset + length]
    token_ids = [tokenizer.encode(text or "").ids + [50256] for text in texts]
    assert actual == dict(zip([1, 2, 3, 4, 5, None], token_ids)) | {
        7: token_ids[-1] * 2
    }
    splits = [placement[:4] for placement in placements if placement[0] in (3, 4, 5)]
    assert splits == [
        (3, 0, 0, 16),
        (4, 0, 0, 1),
        (4, 1, 1, 16),
        (5, 0, 0, 16),
        (5, 1, 16, 16),
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(table, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack(table("length int", (length,)), capacity=10)


def test_sample_data_packs_into_near_minimal_sequence_count(spark, sample, tokenizer):
    packed = packed_pieces(spark, sample).toArrow()
    texts = to_sorted_rows(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    token_ids = {
        doc_id: np.array(tokenizer.encode(text).ids + [0], "<u4")
        for doc_id, text in texts
    }
    for doc_id, start, length, crc in to_sorted_rows(
        packed, "doc_id", "start", "length", "ids_crc32"
    ):
        assert crc == zlib.crc32(token_ids[doc_id][start : start + length])
    seq_lengths = get_sequence_lengths(packed)
    assert sum(seq_lengths) == sum(map(len, token_ids.values()))
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths) / 2048) + 1


def test_empty_input_returns_no_pieces(spark, table):
    assert packed_pieces(spark, {"documents": table(DOCUMENT_SCHEMA)}).collect() == []
