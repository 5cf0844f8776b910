r"""The transducer that splits texts into the words inside which byte-level BPE merges.

It is the byte-level pattern as a table of states, and cuts exactly where this would:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable
from enum import IntEnum
from functools import cache
from itertools import pairwise, product

import numpy as np
from tokenizers import Regex, normalizers

from dockhand.llm.characters import NUM_CODE_POINTS, all_characters, code_points
from dockhand.llm.transducers import transduce

# BLANK is any whitespace except a space. The last four are the letters used in contractions.
_Kind = IntEnum("_Kind", "SIGN QUOTE NUMBER SPACE BLANK LETTER STMD RV L E", start=0)
_State = IntEnum(
    "_State", "START SIGNS NUMBERS LETTERS SPACE BLANK QUOTE QUOTE_RV QUOTE_L", start=0
)

_CHARS_BY_KIND = {
    _Kind.QUOTE: "'",
    _Kind.SPACE: " ",
    _Kind.STMD: "stmd",
    _Kind.RV: "rv",
    _Kind.L: "l",
    _Kind.E: "e",
}
_RUN_STATE_BY_KIND = {
    _Kind.SIGN: _State.SIGNS,
    _Kind.QUOTE: _State.SIGNS,
    _Kind.NUMBER: _State.NUMBERS,
    _Kind.SPACE: _State.SPACE,
    _Kind.BLANK: _State.BLANK,
}
_CONTRACTION_TRANSITIONS = {
    _Kind.STMD: _State.START,
    _Kind.RV: _State.QUOTE_RV,
    _Kind.L: _State.QUOTE_L,
}
_EXPECTED_KIND_BY_STATE = {_State.QUOTE_RV: _Kind.E, _State.QUOTE_L: _Kind.L}

# Output bit flags: a word starts at the current character, or at the previous one.
_HERE, _BEFORE = 1, 2
# Added to a character's kind at the start of a text and at both boundaries of a special token.
_RESTART = len(_Kind)
_NUM_SYMBOLS = 2 * len(_Kind)


class Splitter:
    """Finds word boundaries in a batch of texts. Each special token is treated as one word."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = _character_kinds()
        table = np.array(
            [_transition(*pair) for pair in product(_State, range(_NUM_SYMBOLS))]
        )
        self._targets = table[:, 0] * _NUM_SYMBOLS
        self._outputs = table[:, 1].astype(np.uint16)

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return a word-start mask (per byte, plus the end) and the special tokens' byte ranges.

        `data` must hold concatenated, valid UTF-8 texts that start at `offsets`.
        """
        raw = data.tobytes()
        special_ranges = self._special_ranges(raw, offsets)
        restarts = np.zeros(len(raw) + 1, np.uint8)
        restarts[offsets] = restarts[np.array(special_ranges, int)] = _RESTART
        starts_character = np.append(data & 0xC0 != 0x80, True)
        symbols = (
            self._kinds.take(code_points(raw.decode() + "."))
            + restarts[starts_character]
        )

        outputs, _ = transduce(self._step, symbols, _State.START)
        starts_word = np.zeros(len(raw) + 1, bool)
        starts_word[starts_character] = outputs & _HERE | np.roll(outputs, -1) & _BEFORE
        for start, end in special_ranges:
            starts_word[start + 1 : end] = False
        return starts_word, special_ranges

    def _special_ranges(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        if not self._special.search(raw):
            return []
        text_spans = pairwise(offsets.tolist())
        return [
            match.span()
            for span in text_spans
            for match in self._special.finditer(raw, *span)
        ]

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = states + symbols
        return self._targets[indices], self._outputs[indices]


def _transition(state: _State, symbol: int) -> tuple[_State, int]:
    kind = _Kind(symbol % _RESTART)
    is_restart = symbol >= _RESTART
    run_state = _RUN_STATE_BY_KIND.get(kind, _State.LETTERS)
    new_word_state = _State.QUOTE if kind == _Kind.QUOTE else run_state
    if state in _EXPECTED_KIND_BY_STATE:
        if kind == _EXPECTED_KIND_BY_STATE[state] and not is_restart:
            return _State.START, 0
        next_state, output = _transition(_State.LETTERS, symbol)
        return next_state, output | _BEFORE
    if is_restart:
        return new_word_state, _HERE
    if state in (_State.SPACE, _State.BLANK):
        if run_state in (_State.SPACE, _State.BLANK):
            return run_state, 0
        # Split off the last character of a whitespace run. A space becomes the next word's prefix.
        return (
            (run_state, _BEFORE)
            if state == _State.SPACE
            else (new_word_state, _BEFORE | _HERE)
        )
    if state == _State.QUOTE:
        if kind in _CONTRACTION_TRANSITIONS:
            return _CONTRACTION_TRANSITIONS[kind], 0
        state = _State.SIGNS
    return (run_state, 0) if run_state == state else (new_word_state, _HERE)


@cache
def _character_kinds() -> np.ndarray:
    """Classify code points using the tokenizers library, as categories vary by Unicode version."""
    characters = all_characters().encode(errors="ignore").decode()
    kinds = np.full(NUM_CODE_POINTS, _Kind.SIGN, np.uint8)
    negated_patterns = {
        _Kind.LETTER: r"\P{L}",
        _Kind.NUMBER: r"\P{N}",
        _Kind.BLANK: r"\S",
    }
    for kind, pattern in negated_patterns.items():
        members = normalizers.Replace(Regex(f"{pattern}+"), "").normalize_str(
            characters
        )
        kinds[code_points(members)] = kind
    for kind, members in _CHARS_BY_KIND.items():
        kinds[code_points(members)] = kind
    return kinds
