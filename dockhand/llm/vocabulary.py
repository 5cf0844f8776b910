"""A byte-level BPE vocabulary, read from a file of the tokenizers library."""

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from dockhand.llm.splitter import Splitter
from dockhand.storage import Location, StoragePath
from dockhand.workers import ship_library

# Tokenizer files encode these bytes as themselves and map the rest, in order, to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
}


def load_vocabulary(spark: SparkSession, path: Location) -> "Broadcast[Vocabulary]":
    """Load a tokenizer file from any Spark-accessible path and broadcast it to the executors.

    The broadcast size depends on the file, not the corpus. Unsupported tokenizers raise ValueError.
    """
    ship_library(spark.sparkContext)
    return spark.sparkContext.broadcast(
        Vocabulary(StoragePath(spark, path).read_json())
    )


class Vocabulary:
    """BPE tokens indexed by ID and merges indexed by rank. Lower ranks merge first."""

    def __init__(self, description: Mapping[str, Any]):
        _require_byte_level_bpe(description)
        token_to_id = description["model"]["vocab"]
        added_tokens = description.get("added_tokens") or []
        self.special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        self.splitter = Splitter(self.special)

        id_to_bytes = {
            token_id: bytes(map(_CHAR_TO_BYTE.__getitem__, text))
            for text, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token_bytes for token_bytes, token_id in self.special.items()
        }
        # Sentinel ID above all others. It decodes to empty bytes and never merges.
        self.no_token = max(id_to_bytes) + 1
        self.spellings = [
            id_to_bytes.get(token_id, b"") for token_id in range(self.no_token + 1)
        ]
        self.byte_ids = [
            token_to_id[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]

        merges = {}
        for merge in description["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # A duplicate pair takes the rank of its last occurrence.
            merges.pop((token_to_id[left], token_to_id[right]), None)
            merges[token_to_id[left], token_to_id[right]] = token_to_id[left + right]
        self.merged_ids = np.array(list(merges.values()), np.int32)
        self.no_merge = len(merges)
        self.rank_of = {pair: rank for rank, pair in enumerate(merges)}

        # For vectorized lookups, also store the ranks in a sparse open-addressing hash table with
        # linear probing.
        self._pairs = np.array([left << 32 | right for left, right in merges] + [-1])
        self._slot_bits = len(merges).bit_length() + 4
        self._slots = np.full(
            (1 << self._slot_bits) + len(merges), self.no_merge, np.int32
        )
        for rank, slot in enumerate(self._own_slots(self._pairs[:-1]).tolist()):
            while self._slots[slot] != self.no_merge:
                slot += 1
            self._slots[slot] = rank

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token IDs, or `no_merge` if it has none."""
        pairs = left.astype(np.int64) << 32 | right
        return self._probe(pairs, self._own_slots(pairs))

    def _probe(self, pairs: np.ndarray, slots: np.ndarray) -> np.ndarray:
        ranks = self._slots.take(slots)
        collisions = np.flatnonzero(
            (ranks != self.no_merge) & (self._pairs.take(ranks) != pairs)
        )
        if len(collisions):
            ranks[collisions] = self._probe(pairs[collisions], slots[collisions] + 1)
        return ranks

    def _own_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._slot_bits
        ).view(np.int64)


def _require_byte_level_bpe(description: Mapping[str, Any]) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    added_tokens = description.get("added_tokens") or []
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(token.get(option) for token in added_tokens for option in token_options)
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer or added spaces is supported"
        )
