"""Block partitioning of all-pairs series comparisons into tiles of bounded size."""

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rxtrends.operators.frames import union_sources
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import MOST_TASKS

_TILES_PER_TASK = 32
# Increase the block size only while at least this many tiles remain per core.
_MIN_TILES_PER_CORE = 16


class Tiles(NamedTuple):
    """Two DataFrames co-partitioned by ``keys``, with each pair in a group in exactly one tile.

    ``longest`` is the maximum ``length`` of any row, and a full block has about ``block_rows`` rows.
    """

    left: DataFrame
    right: DataFrame
    keys: list[str]
    longest: int
    block_rows: int

    @property
    def has_blocks(self) -> bool:
        """Whether ``left_block`` and ``right_block`` exist; false if every group fits one tile."""
        return "left_block" in self.keys


def cut_into_tiles(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    block_rows: int,
    most_growth: int = 1,
) -> Tiles:
    """Hash each group's rows into blocks and replicate each block once per block of the other side.

    A tile holds about ``block_rows`` rows from each side regardless of group size, and only the
    block counts are broadcast. Rows must differ in some column, such as an ID, and ``by`` must
    include ``length``. Both sides are read more than once, so they should be checkpointed.

    If there are enough tiles, blocks grow by a factor of up to ``most_growth`` to reduce replication.
    """
    block_counts, num_tasks, max_length, growth_factor = _plan_tiles(
        left, right, by, block_rows, most_growth
    )
    num_cores = left.sparkSession.sparkContext.defaultParallelism
    if block_counts and num_tasks > 2 * num_cores:
        # Repartition first, or a few input partitions could end up doing all the replication.
        left, right = (
            side.repartition(num_cores, *side.columns) for side in (left, right)
        )
    left, right, keys = _replicate_sides(left, right, by, block_counts)
    left, right = (side.repartition(num_tasks, *keys) for side in (left, right))
    return Tiles(left, right, keys, max_length, block_rows * growth_factor)


def group_into_tiles(
    left: DataFrame, right: DataFrame, by: Sequence[str], block_rows: int
) -> GroupedData:
    """Union both sides and group the rows into the tiles of :func:`cut_into_tiles`.

    Each row has nulls in the other side's columns. Unlike a cogrouped map function, a grouped map
    function can return its result in batches. Both sides should already have enough partitions.
    """
    block_counts, num_tasks, *_ = _plan_tiles(left, right, by, block_rows)
    left, right, keys = _replicate_sides(left, right, by, block_counts)
    return (
        union_sources(left, right, fill=True)
        .repartition(num_tasks, *keys)
        .groupBy(*keys)
    )


def _plan_tiles(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    block_rows: int,
    most_growth: int = 1,
) -> tuple[SkewAwareLookup | None, int, int, int]:
    """Return the per-group block counts, task count, maximum length and block growth factor.

    The block counts are ``None`` if every group fits in one tile.
    """
    combined = union_sources(
        left.select(*by, lit(True).alias("is_left")),
        right.select(*by, lit(False).alias("is_left")),
    )
    grid = combined.groupBy(*by).agg(
        ceil(count_if("is_left") / block_rows).alias("left_blocks"),
        ceil(count_if(~col("is_left")) / block_rows).alias("right_blocks"),
    )
    tiles_per_group = col("left_blocks") * col("right_blocks")
    stats = grid.agg(F.sum(tiles_per_group), F.max(tiles_per_group), F.max("length"))
    num_tiles, max_group_tiles, max_length = (value or 1 for value in stats.first())
    # Tiles are small but compute-heavy. An explicit partition count prevents adaptive query
    # execution from coalescing them based on their size in bytes.
    num_cores = left.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_tiles, max(2 * num_cores, num_tiles // _TILES_PER_TASK), MOST_TASKS
    )
    growth_factor = min(
        max(isqrt(max_group_tiles // (_MIN_TILES_PER_CORE * num_cores)), 1), most_growth
    )
    scaled_counts = {
        name: ceil(col(name) / growth_factor)
        for name in ("left_blocks", "right_blocks")
    }
    block_counts = (
        SkewAwareLookup(grid.filter(tiles_per_group > 0).withColumns(scaled_counts), by)
        if max_group_tiles > 1
        else None
    )
    return block_counts, num_tasks, max_length, growth_factor


def _replicate_sides(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    block_counts: SkewAwareLookup | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    if block_counts is None:
        return left, right, list(by)
    keys = [*by, "left_block", "right_block"]
    return (
        _replicate_to_tiles(left, block_counts, "left", "right"),
        _replicate_to_tiles(right, block_counts, "right", "left"),
        keys,
    )


def _replicate_to_tiles(
    df: DataFrame, block_counts: SkewAwareLookup, side: str, other_side: str
) -> DataFrame:
    return block_counts.join(df).select(
        *df.columns,
        pmod(xxhash64(*df.columns), f"{side}_blocks").alias(f"{side}_block"),
        explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
            f"{other_side}_block"
        ),
    )
