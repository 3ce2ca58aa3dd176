"""Shuffle a corpus into shards with a seeded two-pass external shuffle.

The first pass distributes records uniformly across buckets that fit in task memory. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform
permutation of all records (Sanders, "Random Permutations on Distributed, External and Hierarchical
Memory", 1998). The texts go through one Spark shuffle and no global sort.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from rxtrends.arguments import InvalidArgument, check_between, check_positive_int
from rxtrends.llm.expressions import coalesce_to_empty
from rxtrends.llm.rows import SEED, with_distribution_key
from rxtrends.session import compute_num_partitions
from rxtrends.sources.folders import prepare_output_dir, exists

BUCKET_BYTES = 24 << 20

# Estimated size of a record, excluding its text.
_RECORD_BYTES = 200
_BUCKETS_PER_GROUP = 4_096


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (position in the shard), both contiguous from 0.

    Shard row counts differ by at most one. All rows and columns are preserved, including duplicate
    rows and rows with a null ID or text. Duplicate texts are distributed like any others. The order
    depends on the rows and the arguments, not on the input partitioning, unless an ID is frequent
    enough to require salting.
    """
    check_positive_int("the number of shards", num_shards)
    check_positive_int("the bytes of a bucket", bucket_bytes)
    check_between("the seed", seed, 0, 2**63 - 1)
    stats = docs.agg(
        count("*"), F.sum(octet_length(coalesce_to_empty("text")) + _RECORD_BYTES)
    )
    total_rows, total_bytes = stats.first()
    num_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), num_shards)
    num_partitions = min(
        num_buckets, compute_num_partitions(docs.sparkSession, num_buckets, 1)
    )
    records = docs.drop("shard", "slot").select(
        struct("*").alias("record"), "doc_id", xxhash64("text").alias("content")
    )
    bucket = pmod(xxhash64(lit(seed), "spread"), lit(num_buckets)).cast("int")
    bucketed = (
        with_distribution_key(records, "doc_id")
        .withColumn("bucket", bucket)
        .drop("doc_id")
    )
    output_schema = bucketed.select(
        "record", lit(0).alias("shard"), lit(0).cast("long").alias("slot")
    ).schema.toNullable()

    def shuffle_bucket(key: tuple, rows: pa.Table, offset: pa.Table) -> pa.Table:
        # Rows arrive in arbitrary order, so sort first to make the permutation deterministic.
        order = np.lexsort([rows["content"].to_numpy(), rows["spread"].to_numpy()])
        order = fisher_yates(
            order.tolist(), np.random.default_rng([seed, key[0].as_py()])
        )
        position = offset["before"][0].as_py() + np.arange(len(rows))
        shard = position * num_shards // total_rows
        slot = position - (shard * total_rows + num_shards - 1) // num_shards
        return pa.table(
            [rows["record"].take(order), shard, slot],
            schema=to_arrow_schema(output_schema),
        )

    def group_by_bucket(df: DataFrame):
        return df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    cogrouped = group_by_bucket(bucketed).cogroup(
        group_by_bucket(_compute_bucket_offsets(bucketed))
    )
    return cogrouped.applyInArrow(shuffle_bucket, output_schema).select(
        "record.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write each bucket in slot order under ``shards/shard=N`` and return the written rows.

    Raises ``InvalidArgument`` if shards already exist, since a training run may be reading them.
    """
    spark = sharded_df.sparkSession
    shards_dir = f"{prepare_output_dir(spark, output_dir)}/shards"
    if exists(spark, shards_dir):
        raise InvalidArgument(
            f"{shards_dir} exists already; name another output folder"
        )
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(shards_dir, compression="zstd")
    return spark.read.schema(sharded_df.schema).parquet(shards_dir)


def fisher_yates(items: list, rng: np.random.Generator) -> list:
    """Shuffle ``items`` in place with the Fisher-Yates algorithm and return the list."""
    for i, j in enumerate(rng.integers(np.arange(len(items)), len(items)).tolist()):
        items[i], items[j] = items[j], items[i]
    return items


def _compute_bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Count the rows ``before`` each bucket, using prefix sums within and across bucket groups."""
    counts = bucketed.groupBy("bucket").agg(count("*").alias("rows"))
    counts = counts.withColumn("run", floor(col("bucket") / _BUCKETS_PER_GROUP))
    group_counts = counts.groupBy("run").agg(F.sum("rows").alias("rows"))
    group_offset = F.sum("rows").over(Window.orderBy("run")) - col("rows")
    local_offset = F.sum("rows").over(
        Window.partitionBy("run").orderBy("bucket")
    ) - col("rows")
    return counts.join(
        group_counts.select("run", group_offset.alias("earlier")), "run"
    ).select(
        col("bucket").alias("bucket"), (col("earlier") + local_offset).alias("before")
    )
