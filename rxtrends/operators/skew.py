"""Skew-tolerant joins and medians for data where one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rxtrends.session import checkpoint

# Broadcast a lookup only if it is within both limits, since strings and arrays can be any length.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20
# A key with more rows than this is spread over several tasks.
HOT_KEY_ROWS = 500_000


class SkewAwareLookup:
    """A lookup table with one row per key, sized once to pick a join strategy for skewed data."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self.keys = list(keys)
        row_bytes = _estimate_size_bytes(struct("*"), self.table.schema)
        totals = self.table.agg(count("*"), F.sum(row_bytes)).first()
        self.size, self.bytes = (total or 0 for total in totals)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) to the lookup: broadcast if it is small, otherwise salted."""
        if self.size <= BROADCAST_ROWS and self.bytes <= BROADCAST_BYTES:
            return df.join(broadcast(self.table), self.keys, how)
        return self._salted_join(df, how)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join with the hottest keys' lookup rows replicated per salt; other keys join as usual.

        The salt is derived from the input partition ID, so it also splits exact duplicate rows and
        is stable across task retries. Rows with a null key match nothing and are salted too.
        """
        hot_keys = checkpoint(
            find_hot_keys(df, self.keys)
            .orderBy(desc("key_rows"))
            .limit(BROADCAST_ROWS)
            .select(*self.keys, ceil(col("key_rows") / HOT_KEY_ROWS).alias("salts"))
        )
        num_salts = coalesce("salts", lit(1))
        has_key = reduce(and_, (col(key).isNotNull() for key in self.keys))
        salted_df = df.join(broadcast(hot_keys), self.keys, "left")
        salt = when(has_key, spark_partition_id() % num_salts).otherwise(
            spark_partition_id()
        )
        salted_df = salted_df.withColumn("salt", salt).drop("salts")
        salted_lookup = self.table.join(broadcast(hot_keys), self.keys, "left")
        salted_lookup = salted_lookup.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        ).drop("salts")
        return salted_df.join(
            salted_lookup.hint("merge"), [*self.keys, "salt"], how
        ).drop("salt")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys with too many rows for one task, with the count as ``key_rows``."""
    counts = df.groupBy(*keys).agg(count("*").alias("key_rows"))
    return counts.filter(col("key_rows") > HOT_KEY_ROWS).dropna()


def with_group_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the exact per-key median of ``value_col``, which must not contain nulls.

    Spark's built-in median holds each group in one task's memory, so hot keys use a bucketed median
    instead. Pass ``census`` to detect hot keys from a superset of ``df`` that is cheaper to count.
    """
    median = F.median(value_col).over(Window.partitionBy(*keys))
    hot_keys = SkewAwareLookup(
        find_hot_keys(df if census is None else census, keys), keys
    )
    if hot_keys.size == 0:
        return df.withColumn(output_col, median)
    df = checkpoint(df)
    hot_medians = SkewAwareLookup(
        _compute_bucketed_median(
            hot_keys.join(df, "left_semi"), keys, value_col, output_col
        ),
        keys,
    )
    unskewed_df = hot_keys.join(df, "left_anti").withColumn(output_col, median)
    return unskewed_df.unionByName(hot_medians.join(df)).select(*df.columns, output_col)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: one 8-byte word plus any variable-length data."""
    word_size = lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return coalesce(word_size + octet_length(value), word_size)
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return coalesce(array_bytes, word_size)
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    return word_size


def _compute_bucketed_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute exact medians by range-partitioning values and scanning only the middle buckets."""
    value_counts = checkpoint(
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("weight"))
        .repartitionByRange(*keys, value_col)
        .withColumn("range", spark_partition_id())
    )
    # A run of `weight` sorted rows ending at cumulative count `reached` contains the middle row, or
    # one of the two middle rows, if `halfway` lies within its inclusive bounds.
    contains_median = col("halfway").between(
        col("reached") - col("weight"), col("reached")
    )
    key_window = Window.partitionBy(*keys)
    median_buckets = (
        value_counts.groupBy(*keys, "range")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reached", F.sum("weight").over(key_window.orderBy("range")))
        .withColumn("halfway", F.sum("weight").over(key_window) / 2)
        .filter(contains_median)
        .select(
            *keys, "range", "halfway", (col("reached") - col("weight")).alias("before")
        )
    )
    bucket_window = Window.partitionBy(*keys, "range").orderBy(value_col)
    return (
        SkewAwareLookup(median_buckets, [*keys, "range"])
        .join(value_counts)
        .withColumn("reached", col("before") + F.sum("weight").over(bucket_window))
        .filter(contains_median)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
