"""Approximate nearest neighbour search by cosine similarity, using a small-world graph per shard.

Vectors are clustered into cells around centroids. A cell is one shard, or is hash-partitioned into
several by id and vector, so dense clusters and frequent vectors do not skew shard sizes. Queries
probe the shards of nearby cells in blocks of bounded size, and Spark merges the per-shard results
into a top k. Identical queries are searched only once.

A row is excluded if its id is null, or its vector is null, empty or zero or has a null or
non-finite component. Rows are deduplicated by id and vector. Vectors are only compared with those
of the same dimension. Other columns are not read, and empty input produces empty output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockhand.llm.batches import get_offsets
from dockhand.llm.cells import TRIALS, Cells, directions, to_scaled_matrix
from dockhand.llm.small_world import NO_NODE, SmallWorldGraph
from dockhand.operators.joins import lookup
from dockhand.runtime import materialize
from dockhand.workers import ship_library

# Shards and query blocks are made smaller if they would exceed this many vector components.
_MAX_COMPONENTS = 1 << 23
# Cell sizes vary, so the average cell targets only this fraction of a shard's capacity.
_CELL_FILL_FACTOR = 0.8
_MIN_SAMPLES_PER_CELL = 16

_CELL_KEYS = ["dimensions", "cell"]
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"question": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Index:
    """The fitted cells and a persistable DataFrame with one row per indexed vector.

    Its columns are `dimensions`, `cell`, `shard`, `node`, `id`, `vector` and `neighbours`, the
    node's links across all layers as one flat array. Identical vectors in a shard share a node.
    """

    cells: Cells
    rows: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
    degree: int = 16,
    beam: int = 64,
    sample_rows: int = 131_072,
    cell_recall: float = 0.985,
) -> Index:
    """Index all valid rows. Only the centroids are fitted on a sample, of at most `sample_rows`.

    There is at most one cell per 16 sampled rows; beyond that, cells get more shards. Queries probe
    as many cells as are needed to reach a recall of `cell_recall` on the calibration rows.
    """
    if degree < 2:
        raise ValueError("The degree must be at least 2")

    def index_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_matrix(rows), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        graph = SmallWorldGraph.build(directions(unique_vectors[order]), degree, beam)
        nodes = np.argsort(order)[inverse.ravel()]
        links = pa.ListArray.from_arrays(graph.offsets, graph.neighbours).take(nodes)
        return rows.append_column("node", [nodes]).append_column("neighbours", links)

    ship_library(vectors.sparkSession.sparkContext)
    distinct_df = materialize(
        _select_valid_vectors(vectors, id_column, vector_column).distinct()
    )
    cells, assigned_df = _fit_and_assign_cells(
        distinct_df, shard_rows, sample_rows, cell_recall
    )
    sharded_df = _assign_buckets(assigned_df, "shard", shard_rows)
    schema = f"{sharded_df.schema.toDDL()}, node bigint, neighbours array<int>"
    graphs_df = sharded_df.groupBy(*_CELL_KEYS, "shard").applyInArrow(
        index_shard, schema
    )
    return Index(cells, materialize(graphs_df))


def search_index(
    index: Index,
    queries: DataFrame,
    *,
    count: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 16_384,
    beam: int = 320,
) -> DataFrame:
    """Return the top `count` neighbours per query as `query_id`, `rank`, neighbour id and `score`.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id.
    Queries that share an id share one ranking. A wider `beam` improves recall but is slower.
    """
    ship_library(queries.sparkSession.sparkContext)
    queries = _select_valid_vectors(queries, id_column, vector_column).distinct()
    excluded_id = F.when((F.count("*") == 1) & F.lit(skip_own_id), F.min("id")).alias(
        "id"
    )
    distinct_df = queries.groupBy("dimensions", "vector").agg(excluded_id)
    # Materialize the generated ids before using them so that a task retry cannot change them.
    keyed_queries_df = materialize(
        distinct_df.withColumn("question", F.monotonically_increasing_id())
    )

    probed_cell = F.explode(index.cells.visited(_cell_sizes(index), 2 * count + 1))
    probes_df = _assign_buckets(
        materialize(keyed_queries_df.withColumn("cell", probed_cell)),
        "block",
        block_rows,
    )
    query_tiles_df = _once_for_each(probes_df, "shard", index.rows)
    index_tiles_df = _once_for_each(index.rows, "block", probes_df)
    tile_keys = [*_CELL_KEYS, "shard", "block"]
    candidates_df = (
        query_tiles_df.groupBy(*tile_keys)
        .cogroup(index_tiles_df.groupBy(*tile_keys))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, count + 1, beam),
            "question bigint, id bigint, score double",
        )
    )
    top_k_df = _select_top_k(candidates_df, "question", count + 1).join(
        keyed_queries_df.drop("id"), "question"
    )
    query_ids_df = queries.selectExpr("id AS query_id", "vector")
    result_columns = {"id": "id", "score": "score"}
    matches_df = lookup(
        query_ids_df,
        "vector",
        materialize(top_k_df),
        "vector",
        result_columns,
        required=True,
    )
    if skip_own_id:
        matches_df = matches_df.where(F.col("id") != F.col("query_id"))
    ranked_df = _select_top_k(matches_df.drop("vector"), "query_id", count)
    return ranked_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _select_top_k(candidates: DataFrame, query_column: str, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(query_column).orderBy(F.desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= count)


def _fit_and_assign_cells(
    vectors: DataFrame, shard_rows: int, sample_rows: int, recall: float
) -> tuple[Cells, DataFrame]:
    """Fit cells on vectors of the most common dimension, and assign every vector a `cell`."""
    dimension_counts_df = (
        vectors.groupBy("dimensions").count().orderBy(F.desc("count"), "dimensions")
    )
    dimensions, num_vectors = dimension_counts_df.first() or (1, 0)
    max_rows = math.ceil(_MAX_COMPONENTS / dimensions)
    shard_rows = min(shard_rows, max_rows)
    sample_rows = min(sample_rows, max_rows)
    num_cells = min(
        math.ceil(num_vectors / shard_rows / _CELL_FILL_FACTOR),
        sample_rows // _MIN_SAMPLES_PER_CELL,
    )
    if num_vectors <= shard_rows or num_cells < 2:
        return Cells(np.zeros((1, dimensions))), vectors.withColumn("cell", F.lit(0))

    row_hash = F.xxhash64("vector", "id")
    sampled_df = vectors.where(
        (F.col("dimensions") == dimensions)
        & (F.pmod(row_hash, num_vectors) < sample_rows)
    )
    sample = directions(
        _to_matrix(
            sampled_df.orderBy(row_hash).limit(sample_rows).select("vector").toArrow()
        )
    )
    cells = Cells.fit(sample, num_cells)
    assigned_df = materialize(vectors.withColumn("cell", cells.home()))
    # The first sample rows seeded the centroids, so calibrate on the last rows to reduce bias.
    return cells.reaching(recall, sample[-TRIALS:], assigned_df), assigned_df


def _cell_sizes(index: Index) -> np.ndarray:
    num_cells, dimensions = index.cells.centroids.shape
    sizes = np.zeros(num_cells, np.int64)
    matching_df = index.rows.where(F.col("dimensions") == dimensions)
    for cell, row_count in (
        matching_df.groupBy("cell").count().collect() if num_cells > 1 else ()
    ):
        sizes[cell] = row_count
    return sizes


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        F.array_size(vector_column).alias("dimensions"),
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors.where(F.isnotnull("id") & is_finite & is_nonzero)


def _assign_buckets(vectors: DataFrame, name: str, bucket_rows: int) -> DataFrame:
    """Hash each cell's rows into buckets of about `bucket_rows`, adding the bucket as `name`."""
    target_rows = F.least(
        F.lit(bucket_rows), F.ceil(_MAX_COMPONENTS / F.col("dimensions"))
    )
    bucket_counts_df = vectors.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / target_rows).alias("groups")
    )
    bucket = F.pmod(F.xxhash64("id", "vector"), "groups").alias(name)
    return vectors.join(materialize(bucket_counts_df), _CELL_KEYS).select(
        *vectors.columns, bucket
    )


def _once_for_each(rows: DataFrame, name: str, others: DataFrame) -> DataFrame:
    """Replicate each row once per `name` bucket that `others` has in the same cell."""
    max_bucket_df = materialize(
        others.groupBy(*_CELL_KEYS).agg(F.max(name).alias(name))
    )
    return rows.join(max_bucket_df, _CELL_KEYS).withColumn(
        name, F.explode(F.sequence(F.lit(0), name))
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, count: int, beam: int
) -> pa.Table:
    """Return each query's top `count` matches in one shard, excluding the query's `id` if set."""
    if not len(queries) or not len(shard):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shard = shard.sort_by([("node", "ascending"), ("id", "ascending")])
    _, node_offsets, rows_per_node = np.unique(
        shard["node"], return_index=True, return_counts=True
    )
    nodes = shard.take(node_offsets)
    ids = shard["id"].to_numpy()
    vectors = _to_matrix(nodes)
    links = nodes["neighbours"].combine_chunks()
    graph = SmallWorldGraph(
        directions(vectors), links.flatten().to_numpy(), get_offsets(links)
    )

    results = {name: [] for name in _SEARCH_RESULT_SCHEMA.names}
    # Graph search uses single precision, so fetch extra candidates and rescore them exactly.
    rescore_count = 2 * count + 8
    for start in range(0, len(queries), graph.batch_size):
        batch = queries.slice(start, graph.batch_size)
        query_vectors = _to_matrix(batch)
        batch_neighbours = graph.search(
            directions(query_vectors), max(beam, rescore_count)
        )[:, :rescore_count]
        query_metadata = zip(batch["question"].to_pylist(), batch["id"].to_pylist())
        for (query_key, excluded_id), query, neighbours in zip(
            query_metadata, query_vectors, batch_neighbours
        ):
            neighbours = neighbours[neighbours != NO_NODE]
            candidates = (
                (-score, candidate_id)
                for node, score in zip(
                    neighbours,
                    _cosine_similarities(query, vectors[neighbours]).tolist(),
                )
                for candidate_id in ids[node_offsets[node] :][
                    : min(rows_per_node[node], count + 1)
                ].tolist()
                if candidate_id != excluded_id
            )
            for neg_score, candidate_id in sorted(candidates)[:count]:
                for column, value in zip(
                    results.values(), (query_key, candidate_id, -neg_score)
                ):
                    column.append(value)
    return pa.table(results, _SEARCH_RESULT_SCHEMA)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return to_scaled_matrix(rows["vector"].combine_chunks())


def _cosine_similarities(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    squared_norm_products = (vectors * vectors).sum(axis=1) * (query * query).sum()
    return (vectors * query).sum(axis=1) / np.sqrt(squared_norm_products)
