"""Exact top-k search over integer term weights using block-max pruning.

Based on Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024). Each block
of consecutive documents stores the min and max weight of every term, which bound the scores of its
documents. A query scores blocks through their forward index in descending order of upper bound,
and stops when a bound falls below its k-th best score. Pruning skips most blocks for sparse or
clustered vectors, but few for dense, uniformly distributed ones.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, pmod, sequence, struct, transform

from rxtrends.arguments import check_positive_int
from rxtrends.llm import vector_tiles
from rxtrends.llm.rows import with_distribution_key
from rxtrends.llm.vector_tiles import TopKTracker, from_matrix, to_matrix
from rxtrends.llm.words import lengths_to_offsets
from rxtrends.session import checkpoint

SCALE = 64
BLOCK_DOCS = 32

_INT64_INFO = np.iinfo(np.int64)


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = SCALE,
    block_docs: int = BLOCK_DOCS,
    segment_docs: int | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by quantized inner product.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output columns are
    ``query_id``, ``rank``, ``vec_id`` and ``score``. Each component x is quantized to
    floor(scale * x). Ties are broken by the smaller id, and self-matches are excluded. A task scans
    ``segment_docs`` documents at a time, by default as many as fit in a tile.

    Rows with a null id, or a null or non-finite vector or component, are dropped. Shorter vectors
    are zero-padded. Weights and scores are clamped to the int64 range. Duplicate candidates are
    ranked separately, while queries are deduplicated. The result is empty if either input is empty.
    """
    vectors = _quantize(candidates, scale)
    num_vectors, dimension = vector_tiles.get_count_and_dimension(vectors)
    if segment_docs is None:
        segment_docs = vector_tiles.compute_segment_size(num_vectors, dimension)
    for name, value in {
        "k": k,
        "block_docs": block_docs,
        "segment_docs": segment_docs,
    }.items():
        check_positive_int(name, value)
    num_segments = max(math.ceil(num_vectors / segment_docs), 1)
    index = checkpoint(build_blocks(vectors, num_segments, block_docs))

    def route_to_segments(start: int, stop: int) -> Column:
        segment_ids = sequence(lit(start), lit(stop - 1))
        return transform(
            segment_ids, lambda segment_id: struct(segment_id.alias("segment"))
        )

    query_df = checkpoint(vector_tiles.prepare_queries(_quantize(queries, scale)))
    scan = partial(_scan_segment, k=k)
    return vector_tiles.search_in_passes(
        query_df, route_to_segments, 1, num_segments, index, scan, k, "long"
    )


def build_blocks(vectors: DataFrame, num_segments: int, block_docs: int) -> DataFrame:
    """Build the index: one row per block with its ``ids``, term bounds and ``forward`` index.

    Documents are hash-partitioned into segments. Each segment is sorted by dominant term, so that
    similar documents share a block and its bounds are tight.
    """

    def split_into_blocks(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        weights = to_matrix(rows["vector"], np.int64)
        dominant_terms = np.abs(weights).argmax(axis=1)
        order = np.lexsort(
            [ids, weights[np.arange(len(ids)), dominant_terms], dominant_terms]
        )
        ids, weights = ids[order], weights[order]
        starts = np.arange(0, len(ids), block_docs)
        offsets = np.append(starts, len(ids)).astype(np.int32)
        return pa.table(
            {
                "segment": pa.repeat(key[0], len(starts)),
                "ids": pa.ListArray.from_arrays(offsets, ids),
                "highest": from_matrix(np.maximum.reduceat(weights, starts)),
                "lowest": from_matrix(np.minimum.reduceat(weights, starts)),
                "forward": pa.ListArray.from_arrays(offsets, from_matrix(weights)),
            }
        )

    schema = (
        "segment int, ids array<long>, highest array<long>, lowest array<long>,"
        " forward array<array<long>>"
    )
    segment = pmod("spread", lit(num_segments)).cast("int")
    segmented_df = with_distribution_key(vectors, "vec_id").withColumn(
        "segment", segment
    )
    blocks = segmented_df.groupBy("segment").applyInArrow(split_into_blocks, schema)
    return blocks.withColumn("shard", lit(0))


def iter_candidate_blocks(
    upper_bounds: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (query, block) pairs that meet the query's threshold, highest bounds first.

    The caller raises ``thresholds`` in place between batches. A block whose bound equals the
    threshold is included because it may contain a tie with a smaller id.
    """
    order = np.argsort(upper_bounds, axis=1)[:, ::-1]
    start = 0
    while True:
        batch = order[:, start : 2 * start + 1]
        query_indices, positions = np.nonzero(
            np.take_along_axis(upper_bounds, batch, axis=1) >= thresholds[:, None]
        )
        if len(query_indices) == 0:
            return
        yield query_indices, batch[query_indices, positions]
        start += batch.shape[1]


def _quantize(df: DataFrame, scale: float) -> DataFrame:
    weights = transform("vector", lambda x: floor(x.cast("double") * scale))
    return vector_tiles.filter_finite_vectors(df).withColumn("vector", weights)


def _scan_segment(asked: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    ids = pc.list_flatten(blocks["ids"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(blocks["ids"]).to_numpy())
    doc_weights = to_matrix(pc.list_flatten(blocks["forward"]), np.int64)
    query_weights = to_matrix(asked["vector"], np.int64, doc_weights.shape[1])
    dtype = _select_exact_dtype(query_weights, doc_weights)
    query_weights = query_weights.astype(dtype)
    doc_weights = doc_weights.astype(dtype)
    block_max, block_min = (
        to_matrix(blocks[column], np.int64).astype(dtype)
        for column in ("highest", "lowest")
    )
    upper_bounds = _to_long(
        np.maximum(query_weights, 0) @ block_max.T
        + np.minimum(query_weights, 0) @ block_min.T
    )

    thresholds = asked["floor"].fill_null(_INT64_INFO.min).to_numpy()
    top_k = TopKTracker(asked["query_id"].to_numpy(), thresholds, k)
    for query_indices, block_indices in iter_candidate_blocks(
        upper_bounds, top_k.floor
    ):
        block_order = np.argsort(block_indices, kind="stable")
        unique_blocks, group_starts = np.unique(
            block_indices[block_order], return_index=True
        )
        hits = []
        for block, block_queries in zip(
            unique_blocks, np.split(query_indices[block_order], group_starts[1:])
        ):
            scores = _to_long(
                query_weights[block_queries]
                @ doc_weights[offsets[block] : offsets[block + 1]].T
            )
            rows, cols = np.nonzero(scores >= top_k.floor[block_queries, None])
            hits.append(
                (block_queries[rows], ids[offsets[block] + cols], scores[rows, cols])
            )
        top_k.offer(*map(np.concatenate, zip(*hits)))
    return top_k.table()


def _select_exact_dtype(query_weights: np.ndarray, doc_weights: np.ndarray) -> type:
    """Use ``float`` for speed if it holds every possible sum exactly, otherwise Python integers."""
    max_abs_score = (
        np.abs(query_weights.astype(float)).sum(axis=1).max()
        * np.abs(doc_weights.astype(float)).max()
    )
    return float if max_abs_score < 2**52 else object


def _to_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
    return scores.astype(np.int64)
