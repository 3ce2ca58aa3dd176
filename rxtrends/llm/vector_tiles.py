"""Shared utilities for vector search: queries probe the segments of an index, tile by tile.

A tile pairs one shard of a segment with one block of the queries that probe it. Both are bounded,
so task and broadcast sizes do not grow with the data, even if one segment holds a third of it. Each
side is replicated in the shuffle once per partition of the other, so tiles are as large as
comfortably fits in a task's memory.

Segments are probed in passes of increasing size. Each pass updates a query's ``floor``, the minimum
score that a candidate must reach, so later tiles prune more and return few rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from rxtrends.llm.words import lengths_to_offsets
from rxtrends.operators.ranking import first_per_group
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import checkpoint, compute_num_partitions

# Vector components per side of a tile: 16 MB in double precision, or 32,768 64-dimensional vectors.
TILE_VALUES = 1 << 21
# Batch size for scanning a tile's queries, which bounds the size of the score matrices.
QUERIES_AT_ONCE = 1_024

_LEAST_SEGMENTS = 8
_TILES_IN_A_TASK = 4
_PASS_GROWTH = 16
_TILE = ("segment", "shard", "query_block")


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and only finite components."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("long"), col("embedding").alias("vector"))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    total, dimension = vectors.agg(count("*"), F.max(size("vector"))).first()
    return total, dimension or 1


def compute_segment_size(total: int, dimension: int) -> int:
    """Return the vectors per segment: a tile's capacity, or fewer if needed for parallelism."""
    return max(min(TILE_VALUES // dimension, -(-total // _LEAST_SEGMENTS)), 1)


def prepare_queries(vectors: DataFrame) -> DataFrame:
    """Deduplicate to one ``query_id`` and ``vector`` per id, keeping the minimum vector."""
    return vectors.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("vector")
    )


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return first_per_group(candidates, ["query_id"], [desc("score"), asc("vec_id")], k)


def search_in_passes(
    queries: DataFrame,
    route: Callable[[int, int], Column],
    first_pass_probes: int,
    max_probes: int,
    index: DataFrame,
    scan: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
    score_type: str,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each query has at most ``max_probes`` probes. ``route(start, end)`` returns those in the given
    range, as structs of a ``segment`` and any other fields that the scan needs. ``index`` must have
    ``segment`` and ``shard`` columns. ``scan`` receives a batch of queries and the index rows of a
    tile, and returns the candidates that score at least their query's ``floor``.
    """
    schema = f"query_id long, vec_id long, score {score_type}"
    shards = checkpoint(
        index.groupBy("segment").agg((F.max("shard") + 1).alias("shards"))
    )
    pass_queries = queries.withColumn("floor", lit(None).cast(score_type))
    top_k = None
    start = 0
    end = min(first_pass_probes, max_probes)
    while True:
        probes = pass_queries.select(
            "query_id", "vector", "floor", inline(route(start, end))
        )
        hits = _scan_tiles(probes, index, shards, scan, schema, k)
        top_k = top_k_per_query(
            hits if top_k is None else hits.union(top_k.drop("rank")), k
        )
        if end == max_probes:
            return top_k.select("query_id", "rank", "vec_id", "score")
        top_k = checkpoint(top_k)
        floors = top_k.filter(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        pass_queries = checkpoint(queries.join(floors, "query_id", "left"))
        start = end
        end = min(end * _PASS_GROWTH, max_probes)


def _scan_tiles(
    probes: DataFrame,
    index: DataFrame,
    shards: DataFrame,
    scan: Callable,
    schema: str,
    k: int,
) -> DataFrame:
    # Each query needs memory for its vector components and its k results.
    num_values = F.sum(size("vector") + k)
    blocks = probes.groupBy("segment").agg(
        ceil(num_values / TILE_VALUES).alias("blocks")
    )
    layout = SkewAwareLookup(blocks.join(shards, "segment"), ["segment"])
    num_tiles = layout.table.agg(F.sum(col("blocks") * col("shards"))).first()[0] or 0
    num_partitions = compute_num_partitions(
        probes.sparkSession, num_tiles, _TILES_IN_A_TASK
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    def group_by_tile(df: DataFrame):
        # Re-alias the columns so that Spark does not treat the cogroup as an ambiguous self-join.
        aliased = [
            col(name).alias(name) for name in df.drop("blocks", "shards").columns
        ]
        return df.select(*aliased).repartition(num_partitions, *_TILE).groupBy(*_TILE)

    def scan_tile(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if len(queries) == 0 or len(shard) == 0:
            return pa.table({})
        starts = range(0, len(queries), QUERIES_AT_ONCE)
        return pa.concat_tables(
            scan(queries.slice(i, QUERIES_AT_ONCE), shard) for i in starts
        )

    query_block = pmod(xxhash64("segment", "query_id"), col("blocks"))
    left = layout.join(probes).withColumns(
        {"shard": explode_range("shards"), "query_block": query_block}
    )
    right = layout.join(index).withColumn("query_block", explode_range("blocks"))
    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(scan_tile, schema)
    )


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type, dimension: int | None = None
):
    """Convert vectors to the rows of a matrix, zero-padded or truncated to ``dimension``."""
    lengths = pc.list_value_length(column).to_numpy()
    max_length = int(lengths.max(initial=0))
    matrix = np.zeros((len(lengths), max(max_length, dimension or 1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        column
    ).to_numpy()
    return matrix[:, :dimension]


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class TopKTracker:
    """Track the running top ``k`` and the score threshold (``floor``) of each query in a tile."""

    def __init__(self, query_ids: np.ndarray, floor: np.ndarray, k: int):
        self.query_ids = query_ids
        self.floor = floor.copy()
        self.k = k
        self.entries = (
            np.empty(0, np.intp),
            np.empty(0, np.int64),
            np.empty(0, floor.dtype),
        )

    def offer(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into the top ``k``, skipping self-matches. Queries are positional."""
        eligible = (scores >= self.floor[query_idx]) & (
            vec_ids != self.query_ids[query_idx]
        )
        affected = np.isin(self.entries[0], query_idx[eligible])
        query_idx, vec_ids, scores = candidates = [
            np.concatenate([existing[affected], new[eligible]])
            for existing, new in zip(self.entries, (query_idx, vec_ids, scores))
        ]
        # Sort ascending and reverse, because negating the minimum integer would overflow.
        order = np.lexsort([~vec_ids, scores, -query_idx])[::-1]
        ranks = (
            np.arange(len(order))
            - lengths_to_offsets(np.bincount(query_idx))[query_idx[order]]
        )
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.floor[query_idx[kth]] = scores[kth]
        self.entries = tuple(
            np.concatenate([existing[~affected], merged[top_k]])
            for existing, merged in zip(self.entries, candidates)
        )

    def table(self) -> pa.Table:
        query_idx, vec_ids, scores = self.entries
        return pa.table(
            {"query_id": self.query_ids[query_idx], "vec_id": vec_ids, "score": scores}
        )
