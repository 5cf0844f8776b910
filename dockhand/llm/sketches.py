"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

All documents keep the same shingles, so a sketch is a sample that grows with its text. The sketch
of several texts is the union of theirs, and the share of one sketch that lies in another estimates
the same share of their shingles, however unequal the two texts are. Only built-in functions run.

A very short text may have no hash below the threshold. It then keeps its least one, since all such
texts would otherwise have the same fingerprint.

Each text is sketched on its own and whole, however long, so repeated rows get equal sketches, an
empty table stays empty, and other columns do not matter.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.llm.batches import sanitize_text

SHINGLE_WORDS = 5
SCALE = 8

_MAX_HASH = (1 << 63) - 1


def sketch(
    text: ColumnOrName, *, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sorted distinct 63-bit shingle hashes that lie in the lowest 1/`scale` of their range.

    Letter case and the kind of white space do not matter, and a text with too few words is one
    shingle. Only a null text and one without words have an empty sketch.
    """

    def kept_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: _hash(F.slice(words, start, shingle_words))
        )
        kept = F.sort_array(F.array_distinct(downsample(hashes, scale)))
        return F.when(F.size(words) > 0, kept).otherwise(F.array())

    return _evaluate_once(
        F.array_remove(F.split(F.lower(sanitize_text(text)), r"[\h\v]"), ""),
        kept_hashes,
    )


def downsample(hashes: ColumnOrName, scale: int) -> Column:
    """The sketch that the same text would have at a larger scale."""
    threshold = _threshold(scale)

    def lowest(values: Column) -> Column:
        least = F.array_min(values)
        below = F.filter(values, lambda value: value <= threshold)
        return F.when(least > threshold, F.array(least)).otherwise(below)

    return _evaluate_once(column(hashes), lowest)


def merge(one: ColumnOrName, other: ColumnOrName, scale: int = SCALE) -> Column:
    """The sketch of the shingles of both, from sketches of this scale or a smaller one."""
    return F.sort_array(downsample(F.array_union(one, other), scale))


def merge_groups(
    rows: DataFrame, keys: Sequence[str], hashes: ColumnOrName, scale: int = SCALE
) -> DataFrame:
    """Each group's hashes below the threshold, one row per `hash`: they may not fit in one cell."""
    each_hash = rows.select(*keys, F.explode_outer(hashes).alias("hash"))
    return each_hash.where(F.col("hash") <= _threshold(scale)).distinct()


def containment(part: ColumnOrName, whole: ColumnOrName, scale: int = SCALE) -> Column:
    """The estimated share of the shingles of `part` that `whole` has too, from 0 to 1.

    The estimate rests on one shingle in `scale`, so a part of few words needs a small scale. It is
    null if there is no evidence: the part has only its least hash, and the whole would not have
    kept that even if it had it. An empty sketch is contained only in another. Null gives null.
    """
    least = F.array_min(part)
    is_unknown = (least > _threshold(scale)) & (least > F.array_min(whole))
    share = F.coalesce(
        F.try_divide(_intersection_size(part, whole), F.size(part)),
        _both_empty(part, whole),
    )
    return F.when(is_unknown, None).otherwise(share)


def resemblance(one: ColumnOrName, other: ColumnOrName) -> Column:
    """The estimated share of all their shingles that both have; 1 for two empty sketches."""
    union = F.size(F.array_union(one, other))
    return F.coalesce(
        F.try_divide(_intersection_size(one, other), union), _both_empty(one, other)
    )


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """A sketch as 16 lowercase hex digits per hash."""
    digits = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def _threshold(scale: int) -> int:
    if scale < 1:
        raise ValueError("The scale must be at least 1")
    return _MAX_HASH // scale


def _evaluate_once(value: Column, compute: Callable[[Column], Column]) -> Column:
    """As the argument of a lambda, the value is evaluated once, however often it is used."""
    return F.transform(F.array(value), compute)[0]


def _hash(shingle: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(shingle), 1)


def _intersection_size(one: ColumnOrName, other: ColumnOrName) -> Column:
    return F.array_size(F.array_intersect(one, other))


def _both_empty(one: ColumnOrName, other: ColumnOrName) -> Column:
    return (F.array_size(one) + F.array_size(other) == 0).cast("double")
