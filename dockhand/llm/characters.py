"""Unicode code point arrays and character class lookup tables."""

import sys
from functools import cache

import numpy as np
import regex

NUM_CODE_POINTS = sys.maxunicode + 1


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def all_characters() -> str:
    """Return a string of all code points, where index i holds code point i."""
    return (
        np.arange(NUM_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )


@cache
def character_table(*classes: str) -> np.ndarray:
    """Map each code point to the 1-based index of its first matching regex class, or 0 if none."""
    table = np.zeros(NUM_CODE_POINTS, np.uint8)
    characters = all_characters()
    for class_id, pattern in reversed(list(enumerate(classes, 1))):
        for match in regex.finditer(f"{pattern}+", characters, regex.V1):
            table[match.start() : match.end()] = class_id
    return table
