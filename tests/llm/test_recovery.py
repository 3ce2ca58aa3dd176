"""Test that operators that shuffle return the same rows when tasks are rerun or capped."""

import pytest

from rxtrends import session
from rxtrends.llm import queries, recipes
from rxtrends.llm.packing import pack_documents
from rxtrends.llm.sharding import shuffle_into_shards
from tests.llm import samples


def in_small_buckets(spark, data_dir):
    docs = recipes.load(spark, data_dir, "documents")
    return shuffle_into_shards(docs, 4, bucket_bytes=200_000)


def in_small_groups(spark, data_dir):
    docs = recipes.load(spark, data_dir, "documents")
    return pack_documents(docs, recipes.tokenizer_path(), group_pieces=200)


@pytest.mark.parametrize(
    "job",
    [
        in_small_buckets,
        in_small_groups,
        queries.approximate_neighbors,
        queries.top_scoring_vectors,
        queries.near_duplicate_groups,
    ],
)
def test_results_are_unchanged_by_lost_shuffle_output_or_task_limit(
    spark, small_dir, monkeypatch, job
):
    java_context = spark.sparkContext._jsc
    cached_rdd_ids = set(java_context.getPersistentRDDs())
    result_df = job(spark, small_dir)
    expected = samples.collect_multiset(result_df)
    assert expected and set(java_context.getPersistentRDDs()) <= cached_rdd_ids

    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert samples.collect_multiset(result_df) == expected

    monkeypatch.setattr(session, "MOST_TASKS", 3)
    assert samples.collect_multiset(job(spark, small_dir)) == expected


@pytest.mark.parametrize("job", [in_small_buckets, in_small_groups])
def test_partition_count_is_capped_at_task_limit(spark, small_dir, monkeypatch, job):
    assert job(spark, small_dir).rdd.getNumPartitions() > 3
    monkeypatch.setattr(session, "MOST_TASKS", 3)
    assert job(spark, small_dir).rdd.getNumPartitions() == 3
