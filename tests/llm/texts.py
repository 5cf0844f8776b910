"""Synthetic text and DataFrame helpers for tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "en": "th he in er an re on at en nd st ing".split(),
    "fr": "é è ou eau ment oi ai tre ç eux que le".split(),
    "ru": "ст но ен то на ов ни ра во ко пр ый".split(),
}

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key _key finding fingerprint first component_id hash span spans row place all_ids features "
    "score count node one other shard id vector dimensions Found"
).split()


def sentences(seed: int, count: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    lengths = (rng.randint(3, 14) for _ in range(count))
    return [
        " ".join(make_word() for _ in range(length)).capitalize() + "."
        for length in lengths
    ]


def prose(seed: int, count: int = 20, language: str = "en") -> str:
    return " ".join(sentences(seed, count, language))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, plus a non-comparable map column."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"odd.name": F.create_map(F.lit(1), F.lit(2))}
    )
