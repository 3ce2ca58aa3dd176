"""An index that partitions series into Voronoi cells by shape so searches can prune most cells."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtrends.functions.arrays import padded
from rxtrends.operators import kernels
from rxtrends.operators.correlation import AXIS
from rxtrends.operators.frames import add_prefix
from rxtrends.operators.tiles import cut_into_tiles
from rxtrends.session import checkpoint

# Comparing a query with this many series costs about as much as shuffling it to their cell.
CELL_ROWS = 4_000
# Tasks carry the pivots and bounding boxes: three vectors per cell, at most 5 MB for 27 years.
MOST_CELLS = 8_192
SEARCH_BLOCK_ROWS = 8_192
_TRAINING_ROWS_PER_CELL = 24


class ShapeIndex:
    """A similarity search index over non-null shapes, searched within each group and year axis.

    The number of cells is derived from the number of pairs between ``shapes`` and ``queries``,
    which defaults to ``shapes``. Both should be checkpointed. Cell assignment affects only the cost
    of a search, never its result.
    """

    def __init__(
        self, shapes: DataFrame, by: Sequence[str], queries: DataFrame | None = None
    ):
        self._group = [*by, *AXIS]
        pivots = _choose_pivots(
            shapes, shapes if queries is None else queries, self._group
        )
        self.members = checkpoint(shapes.withColumn("cell", _nearest_cell(pivots)))
        self._cells = _compute_cell_bounds(self.members, pivots)

    def place(self, queries: DataFrame) -> DataFrame:
        """Add each query's nearest ``cell``, checkpointing so that ties are resolved only once."""
        return checkpoint(queries.withColumn("cell", _nearest_cell(self._cells.pivots)))

    def reachable_cells(self) -> Column:
        """Return the cells that may hold a shape whose correlation reaches a query's ``floor``."""
        cells = self._cells

        @arrow_udf("array<int>")
        def reachable_cells_udf(shapes: pa.Array, lower_bounds: pa.Array) -> pa.Array:
            return kernels.reachable_cells(shapes, lower_bounds, cells)

        return reachable_cells_udf(_pad_shape(cells.pivots.shape[1]), "floor")

    def visit(
        self,
        queries: DataFrame,
        cells: Column,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Route each query to the given cells of its group and apply ``kernel`` to each tile."""
        queries = checkpoint(queries.withColumn("cell", cells))
        cell_keys = [*self._group, "cell"]
        tiles = cut_into_tiles(
            add_prefix(
                queries.withColumn("cell", explode("cell")),
                "left_",
                [*cell_keys, "floor"],
            ),
            add_prefix(self.members, "right_", cell_keys),
            cell_keys,
            SEARCH_BLOCK_ROWS,
        )
        empty_result = to_arrow_schema(schema).empty_table()

        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            return (
                kernel(left, right)
                if left.num_rows and right.num_rows
                else empty_result
            )

        cogroups = tiles.left.groupBy(*tiles.keys).cogroup(
            tiles.right.groupBy(*tiles.keys)
        )
        return cogroups.applyInArrow(search_tile, schema)


def _choose_pivots(
    shapes: DataFrame, queries: DataFrame, group_cols: Sequence[str]
) -> np.ndarray:
    """Return k-means centroids fitted on a sample proportional to the capped number of cells."""
    combined = shapes.select(*group_cols, lit(False).alias("asks")).union(
        queries.select(*group_cols, lit(True))
    )
    group_sizes = combined.groupBy(*group_cols).agg(
        count_if(~col("asks")).alias("members"), count_if("asks").alias("askers")
    )
    pairs_per_group = col("members").cast("double") * col("askers")
    totals = group_sizes.agg(
        F.sum("members"), F.sum("askers"), F.sum(pairs_per_group), F.max("length")
    )
    num_members, num_queries, num_pairs, max_length = (
        total or 1 for total in totals.first()
    )
    pairs_per_row = 2 * num_pairs / (num_members + num_queries)
    num_cells = min(
        math.ceil(max(2 * pairs_per_row ** (1 / 3), pairs_per_row / CELL_ROWS)),
        MOST_CELLS,
    )
    sample_size = num_cells * _TRAINING_ROWS_PER_CELL
    row_hash = xxhash64(*shapes.columns)
    sample = (
        shapes.where(pmod(row_hash, lit(num_members)) < 2 * sample_size)
        .orderBy(row_hash)
        .limit(sample_size)
    )
    return kernels.spherical_k_means(
        sample.select(_pad_shape(max_length)).toArrow()[0], num_cells, max_length
    )


def _compute_cell_bounds(
    members: DataFrame, pivots: np.ndarray
) -> kernels.VoronoiCells:
    values = members.select(
        "cell", posexplode(_pad_shape(pivots.shape[1])).alias("offset", "value")
    )
    bounds = values.groupBy("cell", "offset").agg(F.min("value"), F.max("value"))
    cell_ids, offsets, min_values, max_values = (
        column.to_numpy() for column in bounds.toArrow().columns
    )
    lower = np.full_like(pivots, np.inf)
    upper = np.full_like(pivots, -np.inf)
    lower[cell_ids, offsets], upper[cell_ids, offsets] = min_values, max_values
    return kernels.VoronoiCells(pivots, lower, upper)


def _nearest_cell(pivots: np.ndarray) -> Column:
    @arrow_udf("int")
    def nearest_cell_udf(shapes: pa.Array) -> pa.Array:
        return kernels.nearest_cell(shapes, pivots)

    return nearest_cell_udf(_pad_shape(pivots.shape[1]))


def _pad_shape(length: int) -> Column:
    """Pad shapes to ``length`` so that all year axes share one vector space."""
    return padded(col("units"), length)
