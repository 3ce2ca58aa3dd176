"""Approximate search for negatively correlated series using locality-sensitive hashing (LSH).

A random hyperplane separates two shapes with probability equal to their angle over pi (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). The signs of a shape's random
projections determine its bucket. In each of several hash tables, a series is compared only with
those in the bucket of its negation. At the default threshold, the number of tables grows roughly
as the fourth root of the number of series.

Candidates in a bucket are verified by matrix multiplication. A pair is emitted only by the first
table in which it collides, so neither candidates nor results are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, posexplode
from pyspark.sql.types import StructType

from rxtrends.arguments import check_between, check_correlation
from rxtrends.domain import NEGATIVE_CORR_THRESHOLD
from rxtrends.functions.arrays import padded
from rxtrends.operators import kernels
from rxtrends.operators.correlation import AXIS, to_shapes
from rxtrends.operators.frames import add_prefix
from rxtrends.operators.tiles import group_into_tiles
from rxtrends.session import checkpoint

MISS_CHANCE = 0.005
# Larger buckets are split into tiles. A block of 27-year series takes 7 MB.
BUCKET_BLOCK_ROWS = 32_768
# Shuffling a series to a bucket costs about as much as this many comparisons in a matrix product.
_COMPARISONS_PER_COPY = 1_000
_LEAST_PLANES = 4
_MOST_PLANES = 40
_BUCKET = ("table", "bucket", *AXIS)


def find_opposing_pairs_lsh(
    left: DataFrame,
    right: DataFrame,
    below: float = NEGATIVE_CORR_THRESHOLD,
    miss_rate: float = MISS_CHANCE,
) -> DataFrame:
    """Return the rows of ``correlate`` strictly below a threshold, using approximate search.

    Each pair is missed with probability at most ``miss_rate``. Every candidate is verified, so
    there are no false positives and ``corr`` is exact. Each input is deduplicated first.
    """
    check_correlation("below", below)
    check_between("the chance of a miss", miss_rate, 1e-12, 0.5)
    sides = [
        checkpoint(to_shapes(side).filter(col("units").isNotNull()).distinct())
        for side in (left, right)
    ]
    counts, lengths = zip(
        *(side.agg(count("*"), F.max("length")).first() for side in sides)
    )
    num_tables, num_planes = choose_lsh_parameters(*counts, below, miss_rate)
    max_length = max(length or 1 for length in lengths)
    normals = np.random.default_rng(0).normal(size=(num_tables, num_planes, max_length))
    queries = add_prefix(_assign_buckets(sides[0], -normals), "left_", _BUCKET)
    candidates = add_prefix(_assign_buckets(sides[1], normals), "right_", _BUCKET)
    return _verify_candidate_pairs(queries, candidates, float(below), normals)


def choose_lsh_parameters(
    left_rows: int, right_rows: int, below: float, miss_rate: float
) -> tuple[int, int]:
    """Return the cheapest table count and hyperplanes per table that satisfy ``miss_rate``.

    Falls back to one table with no hyperplanes if the threshold is too weak for useful pruning.
    """
    collision_prob = min(1 - math.acos(-below) / math.pi, 1 - 1e-9)
    if collision_prob <= 0.5:
        return 1, 0
    plans = [
        (
            math.ceil(math.log(miss_rate) / math.log1p(-(collision_prob**num_planes))),
            num_planes,
        )
        for num_planes in range(_LEAST_PLANES, _MOST_PLANES + 1)
    ]
    shuffle_cost = _COMPARISONS_PER_COPY * (left_rows + right_rows)
    num_pairs = left_rows * right_rows
    num_tables, num_planes = min(
        plans, key=lambda plan: plan[0] * (shuffle_cost + num_pairs / 2 ** plan[1])
    )
    return (num_tables, num_planes) if 2 * num_tables <= 2 ** num_planes else (1, 0)


def _assign_buckets(shapes: DataFrame, normals: np.ndarray) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_buckets(units: pa.Array) -> pa.Array:
        return kernels.assign_lsh_buckets(units, normals)

    hashed = shapes.withColumn(
        "buckets", compute_buckets(padded(col("units"), normals.shape[2]))
    )
    return checkpoint(hashed).select(
        *shapes.columns, posexplode("buckets").alias("table", "bucket")
    )


def _verify_candidate_pairs(
    left: DataFrame, right: DataFrame, below: float, normals: np.ndarray
) -> DataFrame:
    key_fields = [
        *left.drop("left_units", *_BUCKET).schema,
        *right.drop("right_units", *_BUCKET).schema,
    ]
    columns = [field.name for field in key_fields]

    def verify_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernels.iter_new_opposing_pairs(
            pa.Table.from_batches(batches), columns, below, normals
        )

    tiles = group_into_tiles(left, right, _BUCKET, BUCKET_BLOCK_ROWS)
    return tiles.applyInArrow(
        verify_tile, StructType(key_fields).add("corr", "double").toNullable()
    )
