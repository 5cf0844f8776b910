"""Byte-level BPE encoding and decoding, producing the same ids as the tokenizers library.

Each word uses a min segment tree whose leaves hold the merge rank and position of its adjacent
pairs, so the root is the leftmost pair with the lowest rank. Each merge updates three leaves, so a
word of n bytes takes O(n log n) time, even for very long words.

These are column functions: duplicate rows produce identical results, an empty DataFrame stays
empty, and other columns are ignored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName
from dockhand.llm.batches import (
    get_bytes,
    build_binary_array,
    get_offsets,
    map_slices,
    sanitize_text,
)
from dockhand.llm.vocabulary import Vocabulary

# Short words are padded to one of these widths (the leaf count) and merged in vectorized batches.
_PADDED_WIDTHS = (2, 4, 8, 16, 32, 64)
# Sized so that a batch fits in the CPU cache.
_LEAVES_PER_BATCH = 1 << 16


def encode(text: ColumnOrName, vocabulary: Broadcast[Vocabulary]) -> Column:
    """Encode the full text as `array<int>` token ids. Null or empty text yields an empty array.

    No special tokens are added, but those that appear in the text are encoded as their own ids.
    """
    return map_slices(
        lambda texts: encode_texts(texts, vocabulary.value),
        sanitize_text(text),
        "array<int>",
    )


def decode(ids: ColumnOrName, vocabulary: Broadcast[Vocabulary]) -> Column:
    """Decode token ids to text, including special tokens.

    Null arrays decode to "", null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return map_slices(
        lambda id_lists: decode_ids(id_lists, vocabulary.value),
        _null_to_empty_array(ids),
        "string",
    )


def ids_to_bytes(ids: ColumnOrName) -> Column:
    """Serialize token ids as little-endian uint32 for training files. Null yields empty bytes."""

    def pack(id_lists: pa.Array) -> pa.Array:
        return build_binary_array(
            id_lists.flatten().to_numpy().astype("<u4"), 4 * get_offsets(id_lists)
        )

    return map_slices(pack, _null_to_empty_array(ids), "binary")


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each text, encoding each distinct word in the batch only once."""
    data = get_bytes(texts)
    offsets = get_offsets(texts)
    word_offsets = np.flatnonzero(vocabulary.splitter.split(data, offsets)[0])
    words = build_binary_array(data, word_offsets).dictionary_encode()
    ids = _encode_words(words.dictionary, vocabulary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
    )


def decode_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    lookup_ids = np.where(
        (ids >= 0) & (ids < vocabulary.no_token), ids, vocabulary.no_token
    )
    tokens = pa.array(vocabulary.spellings).take(lookup_ids)
    texts = build_binary_array(
        get_bytes(tokens), get_offsets(tokens)[get_offsets(id_lists)]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def merge_word(word: bytes, vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a word and return the token starting at each byte, or `no_token`."""
    size = len(word)
    get_rank = vocabulary.rank_of.get
    no_merge = vocabulary.no_merge
    tokens = [vocabulary.byte_ids[byte] for byte in word] + [vocabulary.no_token]
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def leaf_key(pos: int) -> int:
        return get_rank((tokens[pos], tokens[next_pos[pos]]), no_merge) * size + pos

    tree = [0] * size + [leaf_key(pos) for pos in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while size and tree[1] < no_merge * size:
        rank, left = divmod(tree[1], size)
        right = next_pos[left]
        tokens[left], tokens[right] = (
            vocabulary.merged_ids.item(rank),
            vocabulary.no_token,
        )
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        for pos in (right, left, max(prev_pos[left], 0)):
            node, min_key = size + pos, leaf_key(pos)
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node //= 2
    return tokens[:size]


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data = get_bytes(words)
    offsets = get_offsets(words)
    tokens = np.array(vocabulary.byte_ids, np.int32).take(data)
    sizes = np.diff(offsets)

    is_special = pc.is_in(words, pa.array(list(vocabulary.special), pa.binary()))
    for i in np.flatnonzero(is_special.to_numpy(zero_copy_only=False)):
        tokens[offsets[i] : offsets[i + 1]] = vocabulary.no_token
        tokens[offsets[i]], sizes[i] = vocabulary.special[words[i].as_py()], 1
    for i in np.flatnonzero(sizes > _PADDED_WIDTHS[-1]):
        word = words[i].as_py()
        tokens[offsets[i] : offsets[i + 1]] = merge_word(word, vocabulary)
    for width in _PADDED_WIDTHS:
        word_indices = np.flatnonzero((sizes > width // 2) & (sizes <= width))
        for batch in np.array_split(
            word_indices, 1 + len(word_indices) * width // _LEAVES_PER_BATCH
        ):
            is_token = np.arange(2 * width) < sizes[batch, None]
            positions = (offsets[batch, None] + np.arange(width))[is_token[:, :width]]
            padded = np.full(is_token.shape, vocabulary.no_token, np.int32)
            padded[is_token] = tokens[positions]
            _merge_rows(padded, vocabulary)
            tokens[positions] = padded[is_token]

    token_starts = np.flatnonzero(tokens != vocabulary.no_token)
    return pa.ListArray.from_arrays(
        np.searchsorted(token_starts, offsets), tokens[token_starts]
    )


def _merge_rows(padded: np.ndarray, vocabulary: Vocabulary) -> None:
    """Run a vectorized, in-place `merge_word`. Each word must fit in the left half of its row.

    Each iteration applies one merge to every word that still has a mergeable pair. The tree and
    link arrays share the layout of `padded`, so a word has the same offset in all of them.
    """
    width = padded.shape[1] // 2
    tokens = padded.ravel()
    no_merge_key = vocabulary.no_merge * width
    tree_rows = np.full_like(padded, no_merge_key)
    trees, next_step, prev_step = tree_rows.ravel(), *np.ones(
        (2, tokens.size), np.uint8
    )

    def leaf_keys(positions: np.ndarray) -> np.ndarray:
        ranks = vocabulary.ranks(
            tokens[positions], tokens[positions + next_step[positions]]
        )
        return (ranks * width + (positions & width - 1)).astype(np.int32)

    def update_trees(
        row_offsets: np.ndarray, positions: np.ndarray, min_keys: np.ndarray | int
    ) -> None:
        nodes = positions + width
        trees[nodes] = min_keys
        for _ in range(width.bit_length() - 1):
            min_keys = np.minimum(min_keys, trees[nodes ^ 1])
            nodes = (nodes + row_offsets) >> 1
            trees[nodes] = min_keys

    is_token = tokens != vocabulary.no_token
    pair_starts = np.flatnonzero(is_token[:-1] & is_token[1:])
    trees[pair_starts + width] = leaf_keys(pair_starts)
    for node in range(width - 1, 0, -1):
        tree_rows[:, node] = np.minimum(
            tree_rows[:, 2 * node], tree_rows[:, 2 * node + 1]
        )

    row_offsets = np.arange(0, tokens.size, 2 * width)
    while len(row_offsets := row_offsets[trees[row_offsets + 1] < no_merge_key]):
        roots = trees[row_offsets + 1]
        left = row_offsets + (roots & width - 1)
        right = left + next_step[left]
        tokens[left] = vocabulary.merged_ids.take(roots // width)
        tokens[right] = vocabulary.no_token
        next_step[left] = prev_step[right + next_step[right]] = (
            next_step[left] + next_step[right]
        )
        previous = np.maximum(left - prev_step[left], row_offsets)
        update_trees(row_offsets, right, no_merge_key)
        update_trees(row_offsets, left, leaf_keys(left))
        update_trees(row_offsets, previous, leaf_keys(previous))


def _null_to_empty_array(ids: ColumnOrName) -> Column:
    return F.coalesce(ids, F.array().cast("array<int>"))
