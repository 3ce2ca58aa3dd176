"""NumPy kernels for similarity search, run within a task on one tile or one batch of rows.

Shapes are unit vectors, so their correlation is a dot product. This module is pickled by value and
shipped with the tasks, so executors need only NumPy and Arrow.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Correlations are rounded to this step for ranking, so floating-point noise cannot break a tie.
RANK_STEP = 1e-9
# Bounds are widened by this much to cover one rank step plus float32 error. Pairs are prefiltered
# in float32, and the few that remain are recomputed in float64.
_TOLERANCE = 1e-5
# For longer shapes, float32 error could exceed the tolerance.
_MAX_FLOAT32_LENGTH = 64
# Dot products are computed in chunks of this size to bound task memory.
_PRODUCTS_PER_CHUNK = 1 << 17
# A block of this many shapes stays in the CPU cache while the other side is scanned.
_CACHE_BLOCK_ROWS = 1 << 10
# A tile flushes its buffered pairs once it has this many.
_PAIRS_PER_BATCH = 1 << 16
# Shapes and hyperplane normals are scaled by this and rounded before taking a projection's sign.
_QUANTIZATION_SCALE = 1 << 20
_KMEANS_ITERATIONS = 6


class VoronoiCells(NamedTuple):
    """A partitioning of shapes by nearest pivot, with the bounding box of each cell."""

    pivots: np.ndarray
    low: np.ndarray
    high: np.ndarray


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(arrays).to_numpy().reshape(len(arrays), -1)


def nearest_cell(shapes: pa.Array, pivots: np.ndarray) -> pa.Array:
    nearest = [
        scores.argmax(axis=1)
        for _, scores in _iter_dot_products(as_matrix(shapes), pivots)
    ]
    return pa.array(np.concatenate(nearest), pa.int32())


def spherical_k_means(
    sample: pa.ChunkedArray, num_clusters: int, length: int
) -> np.ndarray:
    """Return at most ``num_clusters`` unit-length centroids for the distinct shapes in a sample."""
    if len(sample) == 0:
        return np.eye(1, length)
    shapes = np.unique(as_matrix(sample).round(9), axis=0)
    centroids = np.random.default_rng(0).permutation(shapes)[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for chunk, scores in _iter_approx_dot_products(shapes, centroids):
            np.add.at(sums, scores.argmax(axis=1), shapes[chunk])
        sums = np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def assign_lsh_buckets(shapes: pa.Array, normals: np.ndarray) -> pa.Array:
    """Return each shape's bucket per hash table: its projection signs packed into an integer."""
    buckets = _hash_to_buckets(as_matrix(shapes), normals)
    offsets = np.arange(len(buckets) + 1, dtype=np.int32) * len(normals)
    return pa.ListArray.from_arrays(offsets, buckets.astype(np.int64).ravel())


def iter_new_opposing_pairs(
    tile: pa.Table, columns: list[str], below: float, normals: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's pairs strictly below a threshold that did not collide in an earlier ``table``.

    The tile contains rows from both sides. Left rows were hashed by their negated shapes.
    """
    left = _select_side(tile, "left_")
    right = _select_side(tile, "right_")
    if not (left.num_rows and right.num_rows):
        return
    queries = -as_matrix(left["left_units"])
    candidates = as_matrix(right["right_units"])
    earlier_normals = normals[: tile["table"][0].as_py(), :, : candidates.shape[1]]
    matches, num_buffered = [], 0
    for row, column, corr in _iter_new_pairs_above(
        queries, candidates, -below, earlier_normals
    ):
        matches.append((row, column, -corr))
        num_buffered += len(row)
        if num_buffered >= _PAIRS_PER_BATCH:
            yield from _build_pair_table(left, right, matches, columns).to_batches()
            matches, num_buffered = [], 0
    if num_buffered:
        yield from _build_pair_table(left, right, matches, columns).to_batches()


def reachable_cells(
    shapes: pa.Array, thresholds: pa.Array, cells: VoronoiCells
) -> pa.Array:
    """For each query shape, return the cells that may contain a match at or above its threshold.

    Cells are pruned with two upper bounds on the correlation. First, a cell lies beyond the
    hyperplane that bisects its pivot and the pivot nearest to the query. Second, it lies within its
    bounding box: for any scale s, the correlation of q and x is ``(s^2 + 1 - |sq - x|^2) / 2s``,
    and x is no closer to sq than the box is.
    """
    queries = as_matrix(shapes)
    thresholds = thresholds.to_numpy() - _TOLERANCE
    counts, reachable = [], []
    for chunk, scores in _iter_dot_products(queries, cells.pivots):
        pivot_dist = np.sqrt(
            np.abs(2 - 2 * cells.pivots[scores.argmax(axis=1)] @ cells.pivots.T)
        )
        plane_dist = (scores.max(axis=1, keepdims=True) - scores) / (pivot_dist + 1e-6)
        row, cell = np.nonzero(
            np.sqrt(np.abs(1 - plane_dist**2)) >= thresholds[chunk, None]
        )

        threshold = thresholds[chunk][row]
        # Any scale gives a valid bound. This one is close to the tightest for yearly series.
        scale = 1.3 / np.clip(threshold, 0.3, 1)
        point = queries[chunk][row] * scale[:, None]
        box_dist = np.maximum(
            np.maximum(cells.low[cell] - point, point - cells.high[cell]), 0
        )
        mask = (scale**2 + 1 - _rowwise_dot_products(box_dist, box_dist)) / (
            2 * scale
        ) >= threshold
        counts.append(np.bincount(row[mask], minlength=len(scores)))
        reachable.append(cell[mask])
    offsets = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(reachable), pa.int32())
    )


def pairs_above_floor(left: pa.Table, right: pa.Table, columns: list[str]) -> pa.Table:
    """Return the pairs in a tile whose correlation is strictly above the left row's ``floor``."""
    queries = as_matrix(left["left_units"])
    candidates = as_matrix(right["right_units"])
    thresholds, matches = left["floor"].to_numpy(), []
    for chunk, scores in _iter_approx_dot_products(queries, candidates):
        row, column = _find_candidate_indices(scores, thresholds[chunk], chunk.start)
        corr = _rowwise_dot_products(queries[row], candidates[column])
        mask = corr > thresholds[row]
        matches.append((row[mask], column[mask], corr[mask]))
    return _build_pair_table(left, right, matches, columns)


def nearest_pairs(
    left: pa.Table, right: pa.Table, columns: list[str], key: str, k: int
) -> pa.Table:
    """Return each left row's top ``k`` pairs in a tile that meet its ``floor`` and differ in key."""
    right = right.sort_by(f"right_{key}")
    queries = as_matrix(left["left_units"])
    candidates = as_matrix(right["right_units"])
    self_index = (
        pc.index_in(left[f"left_{key}"], right[f"right_{key}"]).fill_null(-1).to_numpy()
    )
    segment_starts = np.arange(0, len(candidates), max(len(candidates) // (3 * k), 1))
    thresholds, matches = left["floor"].to_numpy(), []
    for chunk, scores in _iter_approx_dot_products(queries, candidates):
        self_match_rows = np.flatnonzero(self_index[chunk] >= 0)
        scores[self_match_rows, self_index[chunk][self_match_rows]] = -np.inf
        threshold = thresholds[chunk]
        if len(candidates) >= k:
            # The k-th largest segment maximum bounds the top k from below without a full sort.
            segment_maxima = np.maximum.reduceat(scores, segment_starts, axis=1)
            threshold = np.maximum(
                threshold, np.partition(segment_maxima, -k, axis=1)[:, -k]
            )
        row, column = _find_candidate_indices(scores, threshold, chunk.start)
        corr = _rowwise_dot_products(queries[row], candidates[column])
        order = np.lexsort((column, -np.rint(corr / RANK_STEP), row))
        rank_in_row = np.arange(len(row)) - np.searchsorted(row, row)
        top_indices = order[rank_in_row < k]
        matches.append((row[top_indices], column[top_indices], corr[top_indices]))
    return _build_pair_table(left, right, matches, columns)


def spanning_links(left: pa.Table, right: pa.Table, by: list[str]) -> pa.Table:
    """Link each node in a tile to the smallest node reachable through pairs above ``floor``.

    This spanning forest has the same connected components as the pairs, with fewer edges than nodes.
    """
    queries = as_matrix(left["left_units"])
    candidates = as_matrix(right["right_units"])
    nodes, left_node, right_node = _index_nodes(left["left_node"], right["right_node"])
    thresholds = left["floor"].to_numpy()
    roots = np.arange(len(nodes))
    for chunk, scores in _iter_approx_dot_products(queries, candidates):
        row, column = _find_candidate_indices(scores, thresholds[chunk], chunk.start)
        is_edge = scores[row - chunk.start, column] > thresholds[row] + _TOLERANCE
        borderline = np.flatnonzero(~is_edge)
        corr = _rowwise_dot_products(
            queries[row[borderline]], candidates[column[borderline]]
        )
        is_edge[borderline] = corr > thresholds[row[borderline]]
        roots = _union_components(
            roots, left_node[row[is_edge]], right_node[column[is_edge]]
        )
    return _build_edge_table(left, by, nodes, roots)


def _select_side(tile: pa.Table, prefix: str) -> pa.Table:
    names = [name for name in tile.column_names if name.startswith(prefix)]
    return tile.select(names).filter(tile[f"{prefix}units"].is_valid())


def _hash_to_buckets(shapes: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """Hash shapes to buckets. Quantization makes the products exact, so all tasks agree."""
    num_tables, num_planes, length = normals.shape
    projections = (
        np.rint(normals.reshape(-1, length) * _QUANTIZATION_SCALE)
        @ np.rint(shapes * _QUANTIZATION_SCALE).T
    )
    sign_bits = (projections > 0).reshape(num_tables, num_planes, len(shapes))
    buckets = np.zeros(
        (num_tables, len(shapes)), np.min_scalar_type((1 << num_planes) - 1)
    )
    for plane in reversed(range(num_planes)):
        buckets += buckets + sign_bits[:, plane]
    return np.ascontiguousarray(buckets.T)


def _iter_new_pairs_above(
    queries: np.ndarray, candidates: np.ndarray, threshold: float, normals: np.ndarray
) -> Iterator[tuple]:
    """Yield rows, columns and products of pairs above a threshold that collide in no given table."""
    query_buckets = np.concatenate(
        [_hash_to_buckets(block, normals) for _, block in _iter_row_blocks(queries)]
    )
    thresholds = np.full(len(queries), threshold)
    for start, block in _iter_row_blocks(candidates):
        block_buckets = _hash_to_buckets(block, normals)
        for chunk, scores in _iter_approx_dot_products(queries, block):
            row, column = _find_candidate_indices(
                scores, thresholds[chunk], chunk.start
            )
            no_collision = (
                query_buckets.take(row, 0) != block_buckets.take(column, 0)
            ).all(axis=1)
            row = row[no_collision]
            column = column[no_collision]
            corr = _rowwise_dot_products(queries[row], block[column])
            mask = corr > threshold
            yield row[mask], start + column[mask], corr[mask]


def _iter_row_blocks(shapes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(shapes), _CACHE_BLOCK_ROWS):
        yield start, shapes[start : start + _CACHE_BLOCK_ROWS]


def _index_nodes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> tuple:
    """Return the sorted distinct nodes of two columns, and each column as indices into them."""
    nodes = pc.unique(pa.chunked_array(left.chunks + right.chunks)).sort()
    return (
        nodes,
        pc.index_in(left, nodes).to_numpy(),
        pc.index_in(right, nodes).to_numpy(),
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find on a batch of edges and return the smallest node in each node's component."""
    edge_roots = roots[np.stack([src, dst])]
    while (unmerged := edge_roots[0] != edge_roots[1]).any():
        edge_roots = edge_roots[:, unmerged]
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edge_roots = roots[edge_roots]
    return roots


def _build_edge_table(
    table: pa.Table, by: list[str], nodes: pa.Array, roots: np.ndarray
) -> pa.Table:
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    group_cols = {name: pa.repeat(table[name][0], len(non_roots)) for name in by}
    return pa.table(
        group_cols
        | {"node": nodes.take(non_roots), "parent": nodes.take(roots[non_roots])}
    )


def _iter_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    chunk_rows = max(_PRODUCTS_PER_CHUNK // len(right), 1)
    right_transposed = np.ascontiguousarray(right.T)
    for start in range(0, len(left), chunk_rows):
        chunk = slice(start, start + chunk_rows)
        yield chunk, left[chunk] @ right_transposed


def _iter_approx_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    dtype = np.float32 if left.shape[1] <= _MAX_FLOAT32_LENGTH else np.float64
    return _iter_dot_products(left.astype(dtype), right.astype(dtype))


def _find_candidate_indices(
    scores: np.ndarray, thresholds: np.ndarray, row_offset: int
) -> tuple:
    """Return the indices of the scores that meet their row's threshold within the tolerance."""
    mask = scores >= (thresholds - _TOLERANCE).astype(scores.dtype)[:, None]
    row, column = np.divmod(np.flatnonzero(mask), scores.shape[1])
    return row + row_offset, column


def _rowwise_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products that, unlike matmul, are bit-identical across tiles and operand order."""
    return (left * right).sum(axis=1)


def _build_pair_table(
    left: pa.Table, right: pa.Table, matches: list[tuple], columns: list[str]
) -> pa.Table:
    row, column, corr = map(np.concatenate, zip(*matches))
    keys = {
        name: (
            left[name].take(row)
            if name in left.column_names
            else right[name].take(column)
        )
        for name in columns
    }
    return pa.table(keys | {"corr": np.clip(corr, -1, 1)})
