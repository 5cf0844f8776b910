"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into evenly sized
shards. Within a shard they are assigned, longest first, to the fullest sequence they fit in, which
a segment tree over the remaining capacities finds in logarithmic time. Empty input produces no
pieces and no sequences.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhand.llm.bpe import encode
from dockhand.llm.documents import unique_column_name
from dockhand.llm.vocabulary import Vocabulary
from dockhand.runtime import materialize_with_metrics, repartition_small_scan
from dockhand.workers import ship_library

CAPACITY = 2048
PIECES_PER_SHARD = 200_000


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    *,
    end_id: int,
    capacity: int = CAPACITY,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and emit a row per piece of up to `capacity` tokens.

    Only a document's first piece can be shorter. `piece` (zero-based), `start` (token offset),
    `length` and `ids` replace the text column and any existing columns with those names. Null or
    empty text yields one piece containing only `end_id`. Duplicate rows each yield their own pieces.
    """
    tokens_column = unique_column_name(documents, "all_ids")
    piece_column = unique_column_name(documents, "place")
    num_tokens = F.size(tokens_column)
    last_piece = F.floor((num_tokens - 1) / capacity).cast("int")
    end = num_tokens - (last_piece - F.col(piece_column)) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    output_columns = {
        "piece": F.col(piece_column),
        "start": start.cast("bigint"),
        "length": (end - start).cast("bigint"),
        "ids": F.slice(tokens_column, start + 1, end - start),
    }
    return (
        repartition_small_scan(documents)
        .withColumn(
            tokens_column,
            F.concat(encode(text_column, vocabulary), F.array(F.lit(end_id))),
        )
        .withColumn(piece_column, F.explode(F.sequence(F.lit(0), last_piece)))
        .withColumns(output_columns)
        .drop(text_column, tokens_column, piece_column)
    )


def pack(
    pieces: DataFrame, *, capacity: int = CAPACITY, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it. Pieces are contiguous from offset 0.

    Raises ValueError if a `length` is null or outside 1 to `capacity`. Other columns pass through
    without entering the packing tasks; existing `sequence_id` and `offset` columns are replaced.
    Pieces of equal length are packed in read order. Each shard holds about `shard_pieces` pieces,
    and leaves at most one sequence that is half full or less.
    """
    row_id_column = unique_column_name(pieces, "row")
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    # Materialize the row ids before using them so that a task retry cannot change them.
    indexed_df, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_column, F.monotonically_increasing_id()
        ),
        pieces=F.count("*"),
        misfits=F.count_if(~is_valid_length),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard_key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), (row_id_column, "ascending")])
        sequences, offsets = zip(*best_fit(shard["length"].to_pylist(), capacity))
        base_id = shard_key[0].as_py() << 32
        sequence_ids = [base_id + sequence for sequence in sequences]
        return pa.table(
            {
                row_id_column: shard[row_id_column],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    ship_library(pieces.sparkSession.sparkContext)
    num_shards = max(1, math.ceil(metrics["pieces"] / shard_pieces))
    assignments_df = (
        indexed_df.select(row_id_column, "length")
        .groupBy(F.pmod(F.xxhash64(row_id_column), F.lit(num_shards)))
        .applyInArrow(
            pack_shard, f"{row_id_column} bigint, sequence_id bigint, offset bigint"
        )
    )
    return indexed_df.join(assignments_df, row_id_column).drop(row_id_column)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Assemble training sequences with `sequence_id`, `ids` and their pieces' start `offsets`.

    Each aggregation group is bounded by the size of one sequence.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to the fullest sequence it fits in, yielding (sequence, offset)."""
    num_leaves = 1 << capacity.bit_length()
    # Leaf r stores r while a sequence has exactly r free slots. Inner nodes store their subtree max.
    tree = [0] * (2 * num_leaves)
    sequences_by_remaining: list[list[int]] = [[] for _ in range(capacity + 1)]
    num_sequences = 0

    def update_tree(remaining: int) -> None:
        node = num_leaves + remaining
        subtree_max = remaining if sequences_by_remaining[remaining] else 0
        while node and tree[node] != subtree_max:
            tree[node] = subtree_max
            subtree_max = max(subtree_max, tree[node ^ 1])
            node //= 2

    for length in lengths:
        if tree[1] < length:
            sequence, remaining = num_sequences, capacity
            num_sequences += 1
        else:
            node = 1
            while node < num_leaves:
                node = 2 * node + (tree[2 * node] < length)
            remaining = node - num_leaves
            sequence = sequences_by_remaining[remaining].pop()
            update_tree(remaining)
        sequences_by_remaining[remaining - length].append(sequence)
        update_tree(remaining - length)
        yield sequence, capacity - remaining
