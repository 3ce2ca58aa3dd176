"""Exact similarity search over series: anticorrelated pairs, nearest neighbors and clusters.

Each query is sent only to the :class:`ShapeIndex` cells that cannot be pruned geometrically, and
each tile returns only qualifying pairs. The fraction of pairs evaluated falls as the input grows,
but their number is still nearly quadratic. As in ``correlate``, series are compared within the same
``by`` group and year axis, and constant series never match.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    rint,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from rxtrends.arguments import check_correlation, check_positive_int
from rxtrends.domain import NEGATIVE_CORR_THRESHOLD, TOP_K
from rxtrends.functions.arrays import negate
from rxtrends.operators import kernels
from rxtrends.operators.components import connected_components
from rxtrends.operators.correlation import AXIS, to_shapes
from rxtrends.operators.frames import add_prefix, columns_except
from rxtrends.operators.ranking import first_per_group
from rxtrends.operators.shape_index import ShapeIndex
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import checkpoint

_MIN_CORRELATION = -1.0


def find_anticorrelated_pairs(
    left: DataFrame,
    right: DataFrame | None = None,
    below: float = NEGATIVE_CORR_THRESHOLD,
    by: Sequence[str] = (),
    as_shares: bool = False,
) -> DataFrame:
    """Return exactly the rows of ``correlate`` whose ``corr`` is strictly less than ``below``."""
    check_correlation("below", below)
    shapes = checkpoint(_to_valid_shapes(left, as_shares))
    if right is not None:
        index = ShapeIndex(checkpoint(_to_valid_shapes(right, as_shares)), by, shapes)
        return _search_anticorrelated(shapes, index, index.reachable_cells(), below, by)

    # Search each cross-cell pair from the lower cell ID only, then emit it in both directions.
    index = ShapeIndex(shapes, by)
    index.members = index.members.withColumn("home", col("cell"))
    cells = F.filter(index.reachable_cells(), lambda cell: cell >= col("home"))
    pairs = _search_anticorrelated(index.members.drop("cell"), index, cells, below, by)
    output_cols = columns_except(pairs, "left_home", "right_home")
    swapped_pair = struct(
        *(col(_swap_side_prefix(name)).alias(name) for name in output_cols)
    )
    num_directions = when(col("left_home") == col("right_home"), 1).otherwise(2)
    return pairs.select(
        inline(F.slice(array(struct(*output_cols), swapped_pair), 1, num_directions))
    )


def find_nearest_neighbors(
    left: DataFrame,
    right: DataFrame | None = None,
    k: int = TOP_K,
    by: Sequence[str] = (),
    opposite: bool = False,
    key: str = "ndc",
) -> DataFrame:
    """Return the ``k`` most correlated right series for each left series, with their ``rank``.

    Series with the query's own key are excluded, and ties are broken by ascending key. With
    ``opposite``, return the least correlated series instead. Each query searches its own cell
    first, and the ``k``-th correlation found there is the lower bound that prunes most other cells.
    """
    check_positive_int("k", k)
    shapes = checkpoint(_to_valid_shapes(left))
    candidates = (shapes if right is None else _to_valid_shapes(right)).withColumn(
        "copy", _dedup_key()
    )
    # Duplicate shapes tie, so only the first k can rank. Keep one extra in case the query is one.
    capped_candidates = first_per_group(candidates, [*by, "copy"], [col(key)], k + 1)
    index = ShapeIndex(checkpoint(capped_candidates.drop("copy", "rank")), by, shapes)

    schema = _build_pair_schema(shapes, index, by)
    kernel = partial(kernels.nearest_pairs, columns=schema.names[:-1], key=key, k=k)
    order = [rint(col("corr") / kernels.RANK_STEP).desc(), col(f"right_{key}")]
    keep_top_k = partial(first_per_group, by=[*by, f"left_{key}"], order=order, k=k)

    queries = index.place(_negate_shapes(shapes) if opposite else shapes)
    own_cell = array("cell")
    unbounded_queries = queries.withColumn("floor", lit(_MIN_CORRELATION))
    top_k = checkpoint(
        keep_top_k(index.visit(unbounded_queries, own_cell, kernel, schema))
    )
    lower_bounds = top_k.filter(col("rank") == k).select(
        *by, col(f"left_{key}").alias(key), col("corr").alias("floor")
    )
    bounded_queries = queries.join(lower_bounds, [*by, key], "left").fillna(
        {"floor": _MIN_CORRELATION}
    )
    cross_cell_pairs = index.visit(
        bounded_queries, array_except(index.reachable_cells(), own_cell), kernel, schema
    )
    top_k = keep_top_k(top_k.drop("rank").unionByName(cross_cell_pairs))
    return top_k.withColumn("corr", -col("corr")) if opposite else top_k


def cluster_correlated_series(
    series: DataFrame, above: float, by: Sequence[str] = (), key: str = "ndc"
) -> DataFrame:
    """Cluster series into the connected components of their correlation graph.

    Two series share an edge if their correlation is strictly greater than ``above``. Each series
    gets its cluster's smallest key as ``group`` and the number of series in it as ``group_size``.
    """
    check_correlation("above", above)
    shapes = checkpoint(to_shapes(series).withColumn("copy", _dedup_key()))
    # Duplicate shapes are all connected, so collapse them into one node with the smallest key.
    dedup_cols = [*by, "copy"]
    distinct_shapes = checkpoint(
        shapes.filter(col("units").isNotNull() & lit(bool(above < 1)))
        .groupBy(*dedup_cols, *AXIS)
        .agg(
            F.min(key).alias("node"),
            min_by("units", key).alias("units"),
            count("*").alias("copies"),
        )
    )
    duplicated_shapes = distinct_shapes.filter(col("copies") > 1).select(
        *dedup_cols, "node"
    )
    node_lookup = SkewAwareLookup(duplicated_shapes, dedup_cols)
    nodes = node_lookup.join(shapes, "left").select(
        *by, key, coalesce("node", key).alias("node")
    )

    edges = _find_spanning_edges(distinct_shapes.drop("copy", "copies"), above, by)
    root_lookup = SkewAwareLookup(connected_components(edges, by), [*by, "node"])
    clustered = checkpoint(
        root_lookup.join(nodes, "left").select(
            *by, key, coalesce("parent", "node").alias("group")
        )
    )
    cluster_sizes = clustered.groupBy(*by, "group").agg(count("*").alias("group_size"))
    return (
        SkewAwareLookup(cluster_sizes, [*by, "group"])
        .join(clustered)
        .select(*by, key, "group", "group_size")
    )


def _search_anticorrelated(
    shapes: DataFrame, index: ShapeIndex, cells: Column, below: float, by: Sequence[str]
) -> DataFrame:
    queries = _negate_shapes(shapes).withColumn("floor", lit(-float(below)))
    schema = _build_pair_schema(shapes, index, by)
    kernel = partial(kernels.pairs_above_floor, columns=schema.names[:-1])
    return index.visit(queries, cells, kernel, schema).withColumn("corr", -col("corr"))


def _swap_side_prefix(column: str) -> str:
    side, _, name = column.partition("_")
    return {"left": f"right_{name}", "right": f"left_{name}"}.get(side, column)


def _find_spanning_edges(
    nodes: DataFrame, above: float, by: Sequence[str]
) -> DataFrame:
    index = ShapeIndex(nodes, by)
    # Edges are undirected, so searching from one endpoint is enough.
    cells = F.filter(index.reachable_cells(), lambda cell: cell >= col("cell"))
    schema = nodes.select(*by, "node", col("node").alias("parent")).schema.toNullable()
    queries = index.members.withColumn("floor", lit(float(above)))
    return index.visit(
        queries, cells, partial(kernels.spanning_links, by=list(by)), schema
    )


def _to_valid_shapes(series: DataFrame, as_shares: bool = False) -> DataFrame:
    return to_shapes(series, as_shares).filter(col("units").isNotNull())


def _negate_shapes(shapes: DataFrame) -> DataFrame:
    """Negate shapes so that a search for the highest correlation finds the lowest."""
    return shapes.withColumn("units", negate(col("units")))


def _dedup_key() -> Column:
    """Build a key shared by shapes on the same axis that differ only by floating-point noise.

    Series that are multiples of each other produce such shapes.
    """
    quantized = transform("units", lambda value: rint(value * 1e13).try_cast("long"))
    return array_append(quantized, col("start_year").cast("long"))


def _build_pair_schema(
    queries: DataFrame, index: ShapeIndex, by: Sequence[str]
) -> StructType:
    left_schema = add_prefix(queries.drop("units", *AXIS), "left_", by).schema
    right_schema = add_prefix(
        index.members.drop("units", "cell", *AXIS, *by), "right_"
    ).schema
    return StructType([*left_schema, *right_schema]).add("corr", "double").toNullable()
