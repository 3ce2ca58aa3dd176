"""Approximate maximum inner product search using an inverted file (IVF) index and adaptive scans.

The scan follows Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable
and Efficient Distance Comparison Operations" (2023). After a random rotation, the leading
dimensions of two vectors give an unbiased estimate of their squared distance. Dimensions are
therefore stored and read in blocks, and after each block a hypothesis test prunes the candidates
that are already too distant.

Distances are computed between the unit vectors u and v of a query q and a candidate x. The
candidate scores at least t if and only if |u - v|^2 <= 2 - 2t / (|q| |x|), so input vectors need
not have equal norms.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    exists,
    lit,
    pmod,
    size,
    struct,
    transform,
)

from rxtrends.arguments import check_between, check_positive_int
from rxtrends.llm import vector_tiles
from rxtrends.llm.rows import SEED, bounded_sample, with_distribution_key
from rxtrends.llm.vector_tiles import TopKTracker, from_matrix, to_matrix
from rxtrends.llm.words import lengths_to_offsets, lengths_to_parent_indices
from rxtrends.session import checkpoint

SAMPLE_ROWS = 32_768
TUNING_QUERIES = 200
TARGET_RECALL = 0.97
SIGNIFICANCE = 0.002
BLOCK_COLUMNS = 32

_SAMPLE_ROWS_PER_LIST = 16
_KMEANS_ITERATIONS = 10
_CHUNK_ROWS = 256
# Allows for rounding error, since the rotated vectors are stored as float32.
_TOLERANCE = 1e-5


class VectorIndex(NamedTuple):
    """IVF index that assigns each vector to the inverted list of its nearest centroid.

    ``rows`` contains ``vec_id``, ``vector``, ``list_id``, ``segment``, ``shard`` and the rotated
    unit vector, split into ``block_0``, ``block_1`` and so on. ``sizes`` and ``segments`` have one
    entry per list. ``edges`` holds the start offset of each block and the end offset of the last.
    """

    rows: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    segments: np.ndarray
    rotation: np.ndarray
    edges: list[int]


def build_index(
    candidates: DataFrame,
    lists: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    block_columns: int = BLOCK_COLUMNS,
    shard_rows: int | None = None,
    seed: int = SEED,
) -> VectorIndex:
    """Build an IVF index from the ``vec_id`` and ``embedding`` columns, ignoring all others.

    Centroids are fitted on at most ``sample_rows`` rows, and ``lists`` defaults to half the square
    root of the row count. Small lists share a segment, so a query is shuffled there once for all of
    them. Large segments are split into shards of about ``shard_rows`` rows (default: one tile).

    Rows are excluded if the id is null, or if the vector is null, all zeros or has a null or
    non-finite component. Shorter vectors are zero-padded.
    """
    for name, value in {
        "sample_rows": sample_rows,
        "block_columns": block_columns,
    }.items():
        check_positive_int(name, value)
    vectors = _filter_valid_vectors(candidates)
    row_count, dim = vector_tiles.get_count_and_dimension(vectors)
    if shard_rows is None:
        shard_rows = vector_tiles.compute_segment_size(row_count, dim)
    check_positive_int("shard_rows", shard_rows)
    rng = np.random.default_rng(seed)
    sample = bounded_sample(vectors, "vec_id", sample_rows, row_count, seed).toArrow()
    lists = min(
        lists or math.ceil(row_count**0.5 / 2), len(sample) // _SAMPLE_ROWS_PER_LIST
    )
    centroids = _fit_centroids(
        _normalize_vectors(sample["vector"], dim)[0], max(lists, 1), rng
    )
    rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0].astype(np.float32)
    edges = [*range(0, dim, min(block_columns, math.ceil(dim / 2))), dim]
    model_bc = vectors.sparkSession.sparkContext.broadcast((centroids, rotation))

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroid_matrix, rotation_matrix = model_bc.value
        for chunk in _iter_chunks(batches):
            unit_vectors, _ = _normalize_vectors(chunk["vector"], dim)
            list_ids = (
                (unit_vectors @ centroid_matrix.T).argmax(axis=1).astype(np.int32)
            )
            blocks = map(
                from_matrix, np.hsplit(unit_vectors @ rotation_matrix, edges[1:-1])
            )
            yield pa.record_batch(
                [*chunk.columns, list_ids, *blocks], names=schema.names
            )

    keyed_df = with_distribution_key(vectors, "vec_id")
    null_block = lit(None).cast("array<float>")
    index_cols = {"list_id": lit(0)} | {
        f"block_{n}": null_block for n in range(len(edges) - 1)
    }
    schema = keyed_df.withColumns(index_cols).schema.toNullable()
    assigned_df = checkpoint(keyed_df.mapInArrow(assign_to_lists, schema))
    counts = dict(assigned_df.groupBy("list_id").count().collect())
    sizes = np.array([counts.get(list_id, 0) for list_id in range(len(centroids))])
    segments = (lengths_to_offsets(sizes)[:-1] // shard_rows).astype(np.int32)
    shard_counts = (
        np.rint(np.bincount(segments, sizes) / shard_rows)
        .clip(1)
        .astype(np.int32)[segments]
    )
    segment, num_shards = (
        lit(lookup)[col("list_id")] for lookup in (segments, shard_counts)
    )
    index_df = assigned_df.withColumns(
        {"segment": segment, "shard": pmod("spread", num_shards).cast("int")}
    )
    return VectorIndex(
        index_df.drop("spread"), centroids, sizes, segments, rotation, edges
    )


def nearest_neighbors(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each query scans its ``probes`` nearest lists, or more if those contain too few rows. By default
    ``probes`` is chosen by ``tune_probes``. Each test prunes a true neighbor with probability at
    most ``significance``. Scores are double-precision inner products of the original vectors.

    Ties are broken by the smaller id, and self-matches are excluded. Invalid queries are filtered
    by the same rules as candidates. Duplicate candidates are ranked separately, while duplicate
    queries are deduplicated. With fewer than ``k`` candidates all are returned, and empty inputs
    produce an empty result.
    """
    check_positive_int("k", k)
    check_between("the significance", significance, 0, 0.5)
    probes = tune_probes(index, queries, k) if probes is None else probes
    check_positive_int("the number of probes", probes)
    edges, dim = index.edges, index.edges[-1]
    ratio_bounds = [distance_ratio_bound(end, dim, significance) for end in edges[1:]]
    sc = queries.sparkSession.sparkContext
    index_bc = sc.broadcast((index.centroids, index.sizes, index.rotation))

    @arrow_udf("array<int>")
    def select_probe_lists(vectors: pa.Array) -> pa.Array:
        centroids, sizes, _ = index_bc.value
        probe_lists = []
        for chunk in _iter_chunks([vectors]):
            for ranked_lists in _rank_lists_by_similarity(chunk, centroids):
                min_probes = (
                    np.searchsorted(np.cumsum(sizes[ranked_lists]), 2 * k + 1) + 1
                )
                probe_lists.append(
                    ranked_lists[: max(probes, min_probes)].astype(np.int32)
                )
        return pa.array(probe_lists, pa.list_(pa.int32()))

    def route_to_segments(start: int, end: int) -> Column:
        return _group_lists_by_segment(
            F.slice("route", start + 1, end - start), lit(index.segments)
        )

    def scan(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _scan_segment(
            query_table, candidate_table, index_bc.value[2], edges, ratio_bounds, k
        )

    query_df = vector_tiles.prepare_queries(_filter_valid_vectors(queries))
    query_df = checkpoint(query_df.withColumn("route", select_probe_lists("vector")))
    max_probes = query_df.agg(F.max(size("route"))).first()[0] or 1
    first_pass_probes = math.ceil(max_probes / 8)
    return vector_tiles.search_in_passes(
        query_df,
        route_to_segments,
        first_pass_probes,
        max_probes,
        index.rows,
        scan,
        k,
        "double",
    )


def tune_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    tuning_queries: int = TUNING_QUERIES,
) -> int:
    """Return the minimum number of probes that achieves ``recall`` on a sample of the queries.

    Ground truth comes from a brute-force search of at most ``tuning_queries`` queries against all
    indexed rows.
    """
    check_between("the recall", recall, 0, 1)
    query_df = vector_tiles.prepare_queries(_filter_valid_vectors(queries))
    sample = bounded_sample(
        query_df, "query_id", tuning_queries, query_df.count()
    ).toArrow()
    sample = sample.sort_by("query_id")
    dim = index.edges[-1]
    query_ids = sample["query_id"].to_numpy()
    sample_bc = queries.sparkSession.sparkContext.broadcast(
        to_matrix(sample["vector"], float, dim)
    )

    def compute_exact_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = TopKTracker(query_ids, np.full(len(query_ids), -np.inf), k)
        for chunk in _iter_chunks(batches):
            scores = sample_bc.value @ to_matrix(chunk["vector"], float, dim).T
            query_idx, row_idx = np.nonzero(scores >= top_k.floor[:, None])
            top_k.offer(
                query_idx,
                chunk["vec_id"].to_numpy()[row_idx],
                scores[query_idx, row_idx],
            )
        yield from top_k.table().to_batches()

    scored_df = index.rows.select("vec_id", "vector").mapInArrow(
        compute_exact_top_k, "query_id long, vec_id long, score double"
    )
    ground_truth = broadcast(vector_tiles.top_k_per_query(scored_df, k))
    neighbors = (
        index.rows.join(ground_truth, "vec_id")
        .select("query_id", "vec_id", "list_id")
        .distinct()
    )
    neighbors = neighbors.toArrow()
    if len(neighbors) == 0:
        return 1
    list_ranks = _rank_lists_by_similarity(sample["vector"], index.centroids).argsort(
        axis=1
    )
    query_idx = np.searchsorted(query_ids, neighbors["query_id"].to_numpy())
    probe_ranks = list_ranks[query_idx, neighbors["list_id"].to_numpy()]
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def distance_ratio_bound(columns: int, dim: int, significance: float) -> float:
    """Bound the fraction of a squared distance that falls in the first ``columns`` dimensions.

    The bound is exceeded with probability ``significance``. Under a random rotation the fraction
    follows a beta distribution, evaluated here as sin^2 of an angle with known density.
    """
    if columns == dim or significance == 0:
        return 1.0
    angles = np.linspace(0, np.pi / 2, 20_002)[1:-1]
    remaining = dim - columns
    log_density = (columns - 1) * np.log(np.sin(angles)) + (remaining - 1) * np.log(
        np.cos(angles)
    )
    cdf = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(angles[np.searchsorted(cdf, (1 - significance) * cdf[-1])]) ** 2
    )


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    radius: np.ndarray,
    ratio_bounds: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every distance test.

    Each block is read only for pairs that have not already been pruned.
    """
    squared_norms = (query_blocks[0] ** 2).sum(axis=1)[:, None] + (
        candidate_blocks[0] ** 2
    ).sum(axis=1)
    sq_distance = squared_norms - 2 * query_blocks[0] @ candidate_blocks[0].T
    query_idx, row_idx = np.nonzero(
        ~(sq_distance > ratio_bounds[0] * radius + _TOLERANCE)
    )
    sq_distance = sq_distance[query_idx, row_idx]
    radius = radius[query_idx, row_idx]
    for left, right, bound in zip(
        query_blocks[1:], candidate_blocks[1:], ratio_bounds[1:]
    ):
        diffs = left.take(query_idx, axis=0) - right.take(row_idx, axis=0)
        sq_distance = sq_distance + np.einsum("ij,ij->i", diffs, diffs)
        keep_idx = np.flatnonzero(~(sq_distance > bound * radius + _TOLERANCE))
        query_idx = query_idx[keep_idx]
        row_idx = row_idx[keep_idx]
        sq_distance = sq_distance[keep_idx]
        radius = radius[keep_idx]
    return query_idx, row_idx


def _group_lists_by_segment(lists: Column, segment_by_list: Column) -> Column:
    """Group list ids by segment into an array of ``(segment, lists)`` structs."""

    def build_group(segment: Column) -> Column:
        segment_lists = F.filter(
            lists, lambda list_id: segment_by_list[list_id] == segment
        )
        return struct(segment.alias("segment"), segment_lists.alias("lists"))

    segments = transform(lists, lambda list_id: segment_by_list[list_id])
    return transform(array_distinct(segments), build_group)


def _scan_segment(
    queries: pa.Table,
    candidates: pa.Table,
    rotation: np.ndarray,
    edges: list,
    ratio_bounds: list,
    k: int,
) -> pa.Table:
    # Sort so that score thresholds, and therefore results, are deterministic across task retries.
    candidates = candidates.sort_by([("list_id", "ascending"), ("vec_id", "ascending")])
    vec_ids = candidates["vec_id"].to_numpy()
    dim = edges[-1]
    unit_vectors, query_norms = _normalize_vectors(queries["vector"], dim)
    query_blocks = list(
        map(np.ascontiguousarray, np.hsplit(unit_vectors @ rotation, edges[1:-1]))
    )
    blocks = [
        to_matrix(candidates[f"block_{n}"], np.float32)
        for n in range(len(ratio_bounds))
    ]
    candidate_norms = _normalize_vectors(candidates["vector"], dim)[1]
    raw_vectors = [
        to_matrix(side["vector"], float, dim).T.copy() for side in (queries, candidates)
    ]

    top_k = TopKTracker(
        queries["query_id"].to_numpy(),
        queries["floor"].fill_null(-np.inf).to_numpy(),
        k,
    )
    for probing_idx, chunk in _iter_probe_chunks(
        queries["lists"], candidates["list_id"].to_numpy(), k
    ):
        radius = (
            2
            - 2
            * (top_k.floor / query_norms)[probing_idx, None]
            / candidate_norms[chunk]
        )
        query_idx, row_idx = prune_candidate_pairs(
            [b[probing_idx] for b in query_blocks],
            [b[chunk] for b in blocks],
            radius,
            ratio_bounds,
        )
        query_idx, row_idx = probing_idx[query_idx], row_idx + chunk.start
        scores = sum(
            left[query_idx] * right[row_idx] for left, right in zip(*raw_vectors)
        )
        top_k.offer(query_idx, vec_ids[row_idx], scores)
    return top_k.table()


def _iter_probe_chunks(
    probe_lists: pa.ChunkedArray, list_ids: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield the query indices and row slice for each chunk of each probed list.

    ``list_ids`` must be sorted.
    """
    probed_ids = pc.list_flatten(probe_lists).to_numpy()
    query_idx = lengths_to_parent_indices(pc.list_value_length(probe_lists).to_numpy())
    for list_id in np.unique(probed_ids):
        start, end = np.searchsorted(list_ids, [list_id, list_id + 1])
        probing_idx = query_idx[probed_ids == list_id]
        chunk_start = start
        while chunk_start < end:
            # Start with small chunks, as nothing can be pruned until a query has a score threshold.
            chunk_end = min(
                chunk_start + min(chunk_start - start + 2 * k, _CHUNK_ROWS), end
            )
            yield probing_idx, slice(chunk_start, chunk_end)
            chunk_start = chunk_end


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return vector_tiles.filter_finite_vectors(df).filter(
        exists("vector", lambda x: x != 0)
    )


def _iter_chunks(batches: Iterator) -> Iterator:
    step = 8 * _CHUNK_ROWS
    return (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    )


def _normalize_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, scaling first to avoid overflow when squaring."""
    matrix = to_matrix(vectors, float, dim)
    max_abs = np.maximum(np.abs(matrix).max(axis=1), np.finfo(float).tiny)
    matrix /= max_abs[:, None]
    scaled_norms = np.linalg.norm(matrix, axis=1)
    scaled_norms[scaled_norms == 0] = 1
    return (matrix / scaled_norms[:, None]).astype(np.float32), scaled_norms * max_abs


def _rank_lists_by_similarity(vectors: pa.Array, centroids: np.ndarray) -> np.ndarray:
    unit_vectors, _ = _normalize_vectors(vectors, centroids.shape[1])
    return np.argsort(-unit_vectors @ centroids.T, axis=1, kind="stable")


def _fit_centroids(
    unit_vectors: np.ndarray, lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit spherical k-means, deduplicating first so that duplicates do not bias the centroids."""
    points = np.unique(unit_vectors, axis=0)
    if len(points) == 0:
        return np.zeros((1, unit_vectors.shape[1]), np.float32)
    centroids = rng.permutation(points)[:lists]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk in _iter_chunks([points]):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids
