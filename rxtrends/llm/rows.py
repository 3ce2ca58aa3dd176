"""Seeded hashing, bounded sampling and salting of skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.session import checkpoint

SEED = 42
# Rows with the same ID share a distribution key unless their count exceeds this threshold.
ROWS_OF_ONE_ID = 1_000


def uniform(*values: Column | str) -> Column:
    """Hash the values to a number in [0, 1). Deterministic, so task retries get the same result."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, key: str, size: int, total: int, seed: int = SEED
) -> DataFrame:
    """Sample at most ``size`` of ``total`` rows, taking those with the lowest key hashes.

    Rows with high hashes are filtered out first, so that few rows reach the final task.
    """
    sort_key = uniform(lit(seed), key)
    return df.filter(sort_key * total < 2 * size + 20).orderBy(sort_key).limit(size)


def with_distribution_key(df: DataFrame, key: str) -> DataFrame:
    """Add ``spread``, a hash column for partitioning rows evenly.

    The hash depends only on the key, not on the input partitioning. The exception is hot keys,
    including null, which are salted with the row position to split them up. Positions can change
    when the input is recomputed, so the salted rows are checkpointed.
    """
    df = df.withColumn("spread", xxhash64(key))
    key_counts = df.groupBy("spread").agg(count("*").alias("repeats"))
    hot_keys = SkewAwareLookup(
        key_counts.filter(col("repeats") > ROWS_OF_ONE_ID), ["spread"]
    )
    if hot_keys.size == 0:
        return df
    salted_key = xxhash64("spread", monotonically_increasing_id())
    salted_df = checkpoint(
        hot_keys.join(df, "left_semi").withColumn("spread", salted_key)
    )
    return hot_keys.join(df, "left_anti").unionByName(salted_df).select(*df.columns)
