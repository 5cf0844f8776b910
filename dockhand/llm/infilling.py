"""Fill-in-the-middle (FIM) examples: split a text into three parts and move the middle to the end.

Texts are split at unit boundaries. A unit is a word with its leading whitespace, or the text's
trailing whitespace. An indexable skip list locates the two split points, and built-in functions
do the rest without a shuffle. See Bavarian et al., "Efficient training of language models to fill
in the middle", 2022.

All random choices are derived from the seed and the row id, so they are stable across retries.
Duplicate rows therefore get identical results, and a null id is hashed as an empty string. Null
text is treated as empty, long text is never truncated, and equal split points give an empty middle.
Other columns do not affect the result, and empty input produces empty output.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.llm.batches import (
    make_arrow_udf,
    get_bytes,
    get_offsets,
    iter_slices,
    sanitize_text,
)
from dockhand.llm.documents import unique_column_name
from dockhand.llm.skip_list import SkipList

# Example formats: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_CUTS_SCHEMA = "units bigint, prefix_chars bigint, middle_chars bigint"


@dataclass(frozen=True)
class Infilling:
    """FIM transform for `percent` of the texts, using SPM for `suffix_first_percent` of those."""

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        sentinels = self._marks
        if (
            any(_sentinels_overlap(*pair) for pair in product(sentinels, sentinels))
            or len(set(sentinels)) < 3
        ):
            raise ValueError(
                f"The marks {sentinels} overlap, so texts could not be restored"
            )

    def apply(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        example_column: str = "example",
    ) -> DataFrame:
        """Add or replace a struct of `units`, `form`, `prefix_chars`, `middle_chars` and `text`.

        Text that is empty or contains a sentinel is left unchanged, with both lengths set to null.
        """
        temp_columns = [
            unique_column_name(documents, name)
            for name in ("_whole", "_draws", "_cuts", "_form")
        ]
        text, draws, cuts, form = map(F.col, temp_columns)
        expressions = [
            sanitize_text(column(text_column)),
            self._draws(id_column),
            make_arrow_udf(_find_cuts, _CUTS_SCHEMA)(text, draws[0], draws[1]),
            self._form(text, draws[2], draws[3]),
        ]
        for name, expression in zip(temp_columns, expressions):
            documents = documents.withColumn(name, expression)
        example = F.struct(
            cuts["units"].alias("units"),
            form.alias("form"),
            F.when(form != PLAIN, cuts["prefix_chars"]).alias("prefix_chars"),
            F.when(form != PLAIN, cuts["middle_chars"]).alias("middle_chars"),
            self._rearranged(
                text, form, cuts["prefix_chars"], cuts["middle_chars"]
            ).alias("text"),
        )
        return documents.withColumn(example_column, example).drop(
            *set(temp_columns) - {example_column}
        )

    def restore(self, example: ColumnOrName, form: ColumnOrName) -> Column:
        """Reconstruct the original text using only the example and its format."""
        example, form = column(example), column(form)

        def split_example(
            first_sentinel: str, second_sentinel: str
        ) -> tuple[Column, Column, Column]:
            context = F.substring_index(example, self.middle_mark, 1)
            first = F.substr(
                F.substring_index(context, second_sentinel, 1),
                F.lit(len(first_sentinel) + 1),
            )
            second = F.substring_index(context, second_sentinel, -1)
            return first, F.substring_index(example, self.middle_mark, -1), second

        return (
            F.when(
                form == PSM,
                F.concat(*split_example(self.prefix_mark, self.suffix_mark)),
            )
            .when(
                form == SPM,
                F.concat(*reversed(split_example(self.suffix_mark, self.prefix_mark))),
            )
            .when(form == PLAIN, example)
        )

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def _draws(self, id_column: str) -> Column:
        """Hash the seed and id into four 32-bit values: two for the splits, two for the format."""
        hash_key = F.concat_ws(
            "", F.lit(f"{self.seed}:"), column(id_column).cast("string")
        )
        hex_chunks = (
            F.substring(F.sha2(hash_key, 256), 8 * i + 1, 8) for i in range(4)
        )
        return F.array(*(F.conv(chunk, 16, 10).cast("bigint") for chunk in hex_chunks))

    def _form(self, text: Column, fim_draw: Column, spm_draw: Column) -> Column:
        has_sentinel = reduce(or_, map(text.contains, self._marks))
        return (
            F.when(
                (fim_draw % 100 >= self.percent) | (text == "") | has_sentinel, PLAIN
            )
            .when(spm_draw % 100 < self.suffix_first_percent, SPM)
            .otherwise(PSM)
        )

    def _rearranged(
        self, text: Column, form: Column, prefix_chars: Column, middle_chars: Column
    ) -> Column:
        prefix = F.lit(self.prefix_mark), F.left(text, prefix_chars)
        middle = F.lit(self.middle_mark), F.substr(text, prefix_chars + 1, middle_chars)
        suffix = F.lit(self.suffix_mark), F.substr(
            text, prefix_chars + middle_chars + 1
        )
        return (
            F.when(form == PSM, F.concat(*prefix, *suffix, *middle))
            .when(form == SPM, F.concat(*suffix, *prefix, *middle))
            .otherwise(text)
        )


def _sentinels_overlap(one: str, other: str) -> bool:
    """Return whether `one` is a proper substring of `other`, or its end overlaps `other`'s start."""
    has_suffix_overlap = any(
        other.startswith(one[start:]) for start in range(1, len(one))
    )
    return has_suffix_overlap or one != other and one in other


def _find_cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    draws = np.stack([one.to_numpy(), other.to_numpy()])
    cuts = []
    offset = 0
    for text_slice in iter_slices(texts):
        cuts.append(
            _find_slice_cuts(text_slice, draws[:, offset : offset + len(text_slice)])
        )
        offset += len(text_slice)
    field_names = [field.split()[0] for field in _CUTS_SCHEMA.split(",")]
    return pa.StructArray.from_arrays(list(np.hstack(cuts)), field_names)


def _find_slice_cuts(texts: pa.Array, draws: np.ndarray) -> np.ndarray:
    """Find split points using one shared skip list, in which each text covers a range of ranks."""
    unit_lengths, unit_offsets = _split_units(texts)
    unit_counts = np.diff(unit_offsets)
    start_ranks = unit_offsets[:-1]
    ranks = np.vstack(
        [start_ranks, start_ranks + np.sort(draws % (unit_counts + 1), axis=0)]
    )
    char_offsets = (
        SkipList.build(unit_lengths)
        .code_points_before(ranks.ravel())
        .reshape(ranks.shape)
    )
    return np.vstack([unit_counts, np.diff(char_offsets, axis=0)])


def _split_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's length in code points, and the unit offsets of all text boundaries."""
    data = get_bytes(texts)
    offsets = get_offsets(texts)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    char_offsets = starts - np.searchsorted(continuation_bytes, starts)
    return np.diff(char_offsets), np.searchsorted(starts, offsets)
