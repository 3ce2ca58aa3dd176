"""Connected components of a graph represented as a DataFrame of edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from rxtrends.operators.frames import explode_variants
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import checkpoint, compute_num_partitions

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, returned as ``parent``.

    Input edges must point from a ``node`` to a smaller ``parent``. The minimum node of each
    component has no output row. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so the edge count never grows and long
    chains converge in few iterations. Each step is checkpointed, and no component has to fit in a
    single task.
    """
    edges = checkpoint(edges.distinct())
    # The graph is usually far smaller than the data that the session's partition count is tuned for.
    num_partitions = compute_num_partitions(
        edges.sparkSession, edges.count(), _EDGES_PER_TASK
    )
    node, parent = col("node"), col("parent")
    directions = {"node": node, "parent": parent}, {"node": parent, "parent": node}
    while True:
        symmetric_edges = explode_variants(edges.coalesce(num_partitions), *directions)
        neighborhoods = symmetric_edges.groupBy(*by, "node").agg(
            least(F.min(parent), node).alias("lowest"),
            ((F.min(parent) < node) & (count("*") > 1)).alias("is_inner"),
        )
        lookup = SkewAwareLookup(neighborhoods.coalesce(num_partitions), [*by, "node"])
        if lookup.table.filter("is_inner").isEmpty():
            return edges
        edges = checkpoint(
            _large_star(symmetric_edges, lookup, by).coalesce(num_partitions)
        )
        edges = checkpoint(
            _small_star(edges, by, num_partitions).coalesce(num_partitions)
        )


def _large_star(
    symmetric_edges: DataFrame, neighborhoods: SkewAwareLookup, by: Sequence[str]
) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node of its neighborhood."""
    larger_neighbors = neighborhoods.join(
        symmetric_edges.filter(col("parent") > col("node"))
    )
    return larger_neighbors.select(*by, "parent", "lowest").toDF(*by, "node", "parent")


def _small_star(edges: DataFrame, by: Sequence[str], num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    min_parents = (
        edges.groupBy(*by, "node")
        .agg(F.min("parent").alias("lowest"))
        .coalesce(num_partitions)
    )
    new_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined = SkewAwareLookup(min_parents, [*by, "node"]).join(edges)
    return joined.select(
        *by, new_node.alias("node"), col("lowest").alias("parent")
    ).distinct()
