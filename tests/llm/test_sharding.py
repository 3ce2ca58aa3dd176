import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rxtrends.arguments import InvalidArgument
from rxtrends.llm import queries
from rxtrends.llm.rows import with_distribution_key
from rxtrends.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm import samples


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_written_shards_contain_corpus_in_random_order(
    spark, small_dir, documents, tmp_path
):
    shards_df = queries.shuffled_shards(spark, small_dir, str(tmp_path))
    rows = shards_df.orderBy("shard", "slot").collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = {row.doc_id: row.text.encode() for row in documents.collect()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    ids = np.array([row.doc_id for row in rows])
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.1
    assert 0.45 < (np.diff(ids) > 0).mean() < 0.55
    assert len(list(tmp_path.glob("shards/shard=*"))) == 16
    with pytest.raises(InvalidArgument, match="exists already"):
        write_shards(shards_df, str(tmp_path))


def test_edge_cases_round_trip_and_order_depends_on_seed_not_partitioning(odd_docs):
    shards_df = write_shards(shuffle_into_shards(odd_docs, 5, bucket_bytes=40_000))
    assert_balanced_and_contiguous(shards_df.collect(), 5)
    assert samples.collect_multiset(
        shards_df.drop("shard", "slot")
    ) == samples.collect_multiset(odd_docs.drop("shard", "slot"))

    def collect_positions(df) -> Counter:
        return samples.collect_multiset(df.select("doc_id", "text", "shard", "slot"))

    repartitioned_df = odd_docs.repartition(7)
    assert collect_positions(
        shuffle_into_shards(repartitioned_df, 5, bucket_bytes=40_000)
    ) == collect_positions(shards_df)
    assert collect_positions(
        shuffle_into_shards(odd_docs, 5, 1, bucket_bytes=40_000)
    ) != collect_positions(shards_df)


def test_handles_fewer_rows_than_shards_and_empty_input(odd_docs):
    assert_balanced_and_contiguous(
        shuffle_into_shards(odd_docs.filter("doc_id < 2"), 16).collect(), 16
    )
    assert write_shards(shuffle_into_shards(odd_docs.limit(0), 16)).collect() == []


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(
        tuple(fisher_yates([1, 2, 3], rng)) for _ in range(6_000)
    )
    assert len(permutation_counts) == 6 and all(
        900 < count < 1_100 for count in permutation_counts.values()
    )


def test_distribution_key_splits_hot_key(spark):
    skewed_df = spark.range(6_000, numPartitions=10).select(
        when(col("id") % 3 > 0, col("id"))
    )
    key_counts_df = (
        with_distribution_key(skewed_df.toDF("doc_id"), "doc_id")
        .groupBy("spread")
        .count()
    )
    assert key_counts_df.agg(F.max("count"), F.sum("count")).first() == (1, 6_000)


def test_slots_are_contiguous_with_hot_key_and_nondeterministic_partitioning(spark):
    rows = [(n if n % 3 else None, f"text {n}") for n in range(6_000)]
    # Range boundaries are resampled for each branch of the query plan.
    range_partitioned_df = samples.documents(spark, rows).repartitionByRange(7, "text")
    assert_balanced_and_contiguous(
        shuffle_into_shards(range_partitioned_df, 16).collect(), 16
    )
