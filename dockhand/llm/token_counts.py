"""Exact token counts from a tokenizer compiled into finite-state transducers.

The splitter marks word boundaries, and a second transducer reads the marked bytes. Its state is the
suffix of the current word whose tokenization could still change, and each transition emits the
number of tokens it finalizes. Both run over chunks whose state maps are composed by a prefix scan,
so counting takes one table lookup per byte and never materializes tokens.

Each row is counted independently and without truncation, so duplicate rows get identical counts,
empty input gives empty output, and other columns are ignored.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column

from dockhand.functions.columns import ColumnOrName
from dockhand.llm.batches import get_bytes, get_offsets, map_slices, sanitize_text
from dockhand.llm.bpe import merge_word
from dockhand.llm.transducers import transduce
from dockhand.llm.vocabulary import Vocabulary

_BLOCK_BYTES = 1 << 19
_END_OF_WORD = 256
# The transition table has 16 entries per row. A state's row maps a byte's high nibble to a row of
# transitions indexed by the low nibble. Row 0 stays empty as a sentinel for uncompiled transitions.
_ROW = 16


def token_count(text: ColumnOrName, vocabulary: Broadcast[Vocabulary]) -> Column:
    """Count the token IDs that `bpe.encode` produces for the full text; 0 if null or empty."""
    return map_slices(
        lambda texts: _get_cached_counter(vocabulary.value).count(texts),
        sanitize_text(text),
        "bigint",
    )


class TokenCounter:
    """A token-counting transducer whose transitions are compiled lazily.

    The full state machine is finite but far larger than the part any corpus visits. The table is
    reset once it exceeds `max_rows` rows, which bounds memory without affecting counts.
    """

    def __init__(self, vocabulary: Vocabulary, max_rows: int = 600_000):
        self._vocabulary = vocabulary
        self._max_rows = max_rows
        tokens = vocabulary.spellings
        self._unfinished_tokens = {
            token[:size] for token in tokens for size in range(len(token))
        }
        self._boundaries = lru_cache(1 << 17)(self._find_boundaries)
        self._clear()

    def count(self, texts: pa.Array) -> pa.Array:
        data = get_bytes(texts)
        offsets = get_offsets(texts)
        starts_word, special_ranges = self._vocabulary.splitter.split(data, offsets)
        symbols = data + starts_word[1:] * np.uint16(_END_OF_WORD)

        emitted = np.zeros(len(data) + 1, np.uint16)
        pending = b""
        for start in range(0, len(data), _BLOCK_BYTES):
            if self._used > self._max_rows * _ROW:
                self._clear()
            block = symbols[start : start + _BLOCK_BYTES]
            outputs, state = transduce(self._step, block, self._state_for(pending))
            emitted[start : start + len(block)], pending = outputs, self._pending[state]
        for start, end in special_ranges:
            emitted[start], emitted[start + 1 : end] = 1, 0

        counts = np.add.reduceat(emitted, offsets[:-1], dtype=np.int64)
        return pa.array(np.where(np.diff(offsets) > 0, counts, 0))

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        high = states + (symbols >> 4 & 15)
        low = symbols & 15
        indices = self._links.take(high) + low
        next_states = self._links.take(indices)
        if not next_states.all():
            missing = next_states == 0
            for state, byte in set(
                zip(states[missing].tolist(), (symbols[missing] & 255).tolist())
            ):
                self._compile(state, byte)
            return self._step(states, symbols)
        ends_word = symbols >= _END_OF_WORD
        emitted = (
            self._counts.take(indices) + self._counts.take(next_states) * ends_word
        )
        return np.where(ends_word, self._start, next_states), emitted

    def _compile(self, state: int, byte: int) -> None:
        """Add a transition that emits the number of tokens before the last stable boundary.

        For any continuation of the word, the token containing the next byte starts at a position
        where the buffered suffix is a token prefix. The bytes before it then merge independently.
        """
        buffer = self._pending[state] + bytes([byte])
        stable_mask = self._boundaries(buffer)
        for pos in range(len(buffer)):
            if buffer[pos:] in self._unfinished_tokens:
                stable_mask &= self._boundaries(buffer[:pos])
        next_state = self._state_for(buffer[stable_mask.bit_length() - 1 :])

        row = int(self._links[state + (byte >> 4)]) or self._new_row()
        self._links[state + (byte >> 4)] = row
        self._links[row + (byte & 15)] = next_state
        self._counts[row + (byte & 15)] = stable_mask.bit_count() - 1

    def _state_for(self, pending: bytes) -> int:
        """Get or create the state for `pending`. Its count is emitted if the word ends there."""
        if pending not in self._states:
            state = self._new_row()
            self._states[pending], self._pending[state] = state, pending
            self._counts[state] = self._boundaries(pending).bit_count() - 1
        return self._states[pending]

    def _find_boundaries(self, word: bytes) -> int:
        """Return a bitmask of the byte offsets in `word` where a token starts or ends."""
        tokens = merge_word(word, self._vocabulary)
        no_token = self._vocabulary.no_token
        start_bits = (1 << pos for pos, token in enumerate(tokens) if token != no_token)
        return sum(start_bits, 1 << len(word))

    def _new_row(self) -> int:
        if self._used == len(self._links):
            padding = (0, self._used // _ROW // 4 * _ROW)
            self._links, self._counts = np.pad(self._links, padding), np.pad(
                self._counts, padding
            )
        self._used += _ROW
        return self._used - _ROW

    def _clear(self) -> None:
        self._links = np.zeros(1024 * _ROW, np.int32)
        self._counts = np.zeros(1024 * _ROW, np.uint16)
        self._used = _ROW
        self._states: dict[bytes, int] = {}
        self._pending: dict[int, bytes] = {}
        self._start = self._state_for(b"")


@lru_cache(1)
def _get_cached_counter(vocabulary: Vocabulary) -> TokenCounter:
    """Return this Python worker's counter, so compiled transitions are reused across tasks."""
    return TokenCounter(vocabulary)
