"""Pairwise Pearson correlation of series, and output formats for the resulting pairs.

The output size of :func:`correlate` is the product of its input sizes. If only strongly correlated
or nearest pairs are needed, :mod:`rxtrends.operators.search` finds them without listing all pairs.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    pmod,
    signum,
    size,
    struct,
    when,
)

from rxtrends.arguments import InvalidArgument, check_columns
from rxtrends.domain import EPSILON, NEGATIVE_CORR_THRESHOLD
from rxtrends.functions.arrays import array_sum, dot, let, negate, unit_shape
from rxtrends.operators.frames import add_prefix, compute_once, columns_except
from rxtrends.operators.tiles import Tiles, cut_into_tiles
from rxtrends.session import checkpoint, run_concurrently

# Series are compared only if they match on these columns.
AXIS = ("start_year", "length")

PAIR_BLOCK_ROWS = 512
_MOST_BLOCK_GROWTH = 8
# Pairs are emitted for about this many left series at a time, so each key repeats within a few
# lines of the output file, which improves compression.
_STRIP_ROWS = 32
# Beyond this many terms, an unrolled dot product generates a method too large for JVM compilation.
_MOST_WRITTEN_TERMS = 32


def to_shapes(series: DataFrame, as_shares: bool = False) -> DataFrame:
    """Add ``length`` and standardize ``units`` to a unit vector (shape), or null if r is undefined.

    ``as_shares`` returns the shape of the normalized series while avoiding the precision loss of
    division: a negative total negates the shape, and a zero total gives null.
    """
    units = col("units")

    def shape_of_shares(total: Column) -> Column:
        sign_adjusted = when(total > EPSILON, units).when(
            total < -EPSILON, negate(units)
        )
        return let(sign_adjusted, unit_shape)

    shape = let(array_sum(units), shape_of_shares) if as_shares else unit_shape(units)
    return compute_once(series, length=size(units), units=shape)


def pair_series(
    left: DataFrame, right: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each left series with each right series of the same group, start year and length.

    All columns except ``by`` and ``start_year`` are prefixed with their side. Without ``right``,
    this is a self-join that includes both orders and self-pairs. It runs as an equi-join on tiles.
    """
    sides = [
        side.withColumn("length", size("units")) for side in _collect_sides(left, right)
    ]
    return _join_tiles(_build_tiles([checkpoint(side) for side in sides], by))


def correlate(
    left: DataFrame,
    right: DataFrame | None = None,
    by: Sequence[str] = (),
    as_shares: bool = False,
) -> DataFrame:
    """Return the keys of :func:`pair_series` and ``corr``, which is null if a series is constant.

    Each series is standardized once, before the join, so that a pair costs one dot product.
    """
    if right is not None and ("state" in left.columns) != ("state" in right.columns):
        raise InvalidArgument("national series cannot be correlated with state series")
    tasks = (
        partial(checkpoint, to_shapes(side, as_shares))
        for side in _collect_sides(left, right)
    )
    return correlate_shapes(run_concurrently(left.sparkSession, *tasks), by)


def correlate_shapes(sides: list[DataFrame], by: Sequence[str]) -> DataFrame:
    """Run :func:`correlate` on one or two checkpointed outputs of :func:`to_shapes`."""
    tiles = _build_tiles(sides, by)
    operand_template, product = _dot_product(tiles.longest)
    symmetric = len(sides) == 1 and tiles.has_blocks
    pairs = _join_tiles(
        _keep_upper_triangle(tiles) if symmetric else tiles, operand_template
    )
    keys = columns_except(pairs, "start_year", "left_units", "right_units")
    corr = col("corr")
    clamped_corr = when(F.abs(corr) > 1, signum(corr)).otherwise(corr)
    pairs = pairs.select(*keys, product.alias("corr")).withColumn("corr", clamped_corr)
    return (
        _add_mirrored_pairs(pairs, columns_except(sides[0], *by, *AXIS, "units"))
        if symmetric
        else pairs
    )


def correlate_by_state(left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Run :func:`correlate` on series keyed by drug and state, including cross-state pairs."""
    check_columns("a state series", left, ["ndc", "state"])
    return correlate(left, right)


def count_pairs(left: DataFrame, right: DataFrame | None = None) -> int:
    """Compute the row count of :func:`correlate` from per-axis counts, without building pairs."""
    axis = "start_year", size("units").alias("length")
    counts = [side.groupBy(*axis).count() for side in _collect_sides(left, right)]
    joined = add_prefix(counts[0], "left_", AXIS).join(
        add_prefix(counts[-1], "right_", AXIS), [*AXIS]
    )
    return joined.agg(F.sum(col("left_count") * col("right_count"))).first()[0] or 0


def label_pairs(
    pairs: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build ``source`` and ``target`` labels from each side's space-separated keys."""
    source = concat_ws(" ", *(f"left_{key}" for key in keys))
    target = concat_ws(" ", *(f"right_{key}" for key in keys))
    return pairs.select(*by, source.alias("source"), target.alias("target"), "corr")


def filter_pairs_below(
    labeled_pairs: DataFrame, below: float = NEGATIVE_CORR_THRESHOLD
) -> DataFrame:
    """Keep pairs with a correlation strictly below a threshold, labeled as ``source-target``."""
    pair = concat_ws("-", "source", "target").alias("pair")
    group_cols = columns_except(labeled_pairs, "source", "target", "corr")
    return labeled_pairs.filter(col("corr") < below).select(*group_cols, pair, "corr")


def _collect_sides(left: DataFrame, right: DataFrame | None) -> list[DataFrame]:
    return [left] if right is None else [left, right]


def _build_tiles(sides: list[DataFrame], by: Sequence[str]) -> Tiles:
    group_cols = [*by, *AXIS]
    left = add_prefix(sides[0], "left_", group_cols)
    right = add_prefix(sides[-1], "right_", group_cols)
    return cut_into_tiles(left, right, group_cols, PAIR_BLOCK_ROWS, _MOST_BLOCK_GROWTH)


def _keep_upper_triangle(tiles: Tiles) -> Tiles:
    """Drop the tiles below the diagonal and flag those above it as ``mirrored``."""
    block_offset = col("right_block") - col("left_block")
    left, right = (side.filter(block_offset >= 0) for side in (tiles.left, tiles.right))
    return tiles._replace(
        left=left, right=right.withColumn("mirrored", block_offset > 0)
    )


def _add_mirrored_pairs(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each ``mirrored`` pair's reverse right after it, so gzip stores their r only once."""
    swap_flags = when(col("mirrored"), lit([False, True])).otherwise(lit([False]))
    swapped_cols = {
        side + key: when(col("turned"), col(other + key)).otherwise(col(side + key))
        for side, other in (("left_", "right_"), ("right_", "left_"))
        for key in keys
    }
    exploded = pairs.withColumn("turned", explode(swap_flags))
    return exploded.withColumns(swapped_cols).drop("mirrored", "turned")


def _join_tiles(tiles: Tiles, operand_template: str = "{units}") -> DataFrame:
    left, right = (
        side.withColumn(units_col, expr(operand_template.format(units=units_col)))
        for side, units_col in (
            (tiles.left, "left_units"),
            (tiles.right, "right_units"),
        )
    )
    if tiles.has_blocks:
        pairs = _join_in_strips(
            left, right, tiles.keys, -(-tiles.block_rows // _STRIP_ROWS)
        )
    else:
        pairs = left.join(right.hint("merge"), tiles.keys)
    return pairs.drop("length", "left_block", "right_block")


def _join_in_strips(
    left: DataFrame, right: DataFrame, keys: list[str], num_strips: int
) -> DataFrame:
    """Join on ``keys``, batching each tile's left rows into strips. This adds no extra shuffle."""
    value_cols = columns_except(left, *keys)
    grouped = left.groupBy(*keys, pmod(F.hash(*value_cols), lit(num_strips)))
    strips = grouped.agg(collect_list(struct(*value_cols)).alias("strip_rows"))
    joined = strips.join(right.hint("merge"), keys)
    return joined.select(*keys, inline("strip_rows"), *columns_except(right, *keys))


def _dot_product(max_length: int) -> tuple[str, Column]:
    """Return the SQL template applied to shapes before the join, and their dot product after it.

    Array lambdas are interpreted, while a sum over struct fields is compiled and several times
    faster. Only the first field stays nullable, so that a null shape gives a null product.
    """
    if max_length > _MOST_WRITTEN_TERMS:
        return "{units}", dot(col("left_units"), col("right_units"))
    remaining_fields = (
        f"coalesce(get({{units}}, {i}), 0D) v{i}" for i in range(1, max_length)
    )
    fields = ["{units}[0] v0", *remaining_fields]
    terms = [f"left_units.v{i} * right_units.v{i}" for i in reversed(range(max_length))]
    return f"struct({', '.join(fields)})", expr(" + ".join(terms))
