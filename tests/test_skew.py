import random
import statistics

import pytest
from pyspark.sql.functions import count, expr

from rxtrends.operators import catalogs, skew
from tests.comparison import get_query_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(table, monkeypatch, how):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 2)
    keys = [0] * 200 + [1] * 50 + [2] * 30 + [77] * 90 + [None] * 25 + list(range(30))
    skewed_df = table("key int", [(key,) for key in keys]).repartition(6)
    lookup_df = table("key int, value int", [(key, -key) for key in range(20)])
    assert collect_sorted_rows(
        skew.SkewAwareLookup(lookup_df, ["key"]).join(skewed_df, how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "wide",
    ["repeat('é', 600)", "sequence(1, 200)", "struct(array(null, repeat('x', 1200)))"],
)
def test_lookup_exceeding_byte_limit_is_not_broadcast(spark, monkeypatch, wide):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 2_000)
    df = spark.range(5)
    for num_keys, is_shuffled in [(1, False), (2, True)]:
        lookup_df = spark.range(num_keys).withColumn("a.b", expr(wide))
        joined_df = skew.SkewAwareLookup(lookup_df, ["id"]).join(df)
        assert ("SortMergeJoin" in get_query_plan(joined_df)) == is_shuffled
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(lookup_df)


def test_large_catalog_filters_most_unmatched_reports_before_shuffle(
    table, monkeypatch
):
    monkeypatch.setattr(catalogs, "BROADCAST_ENTRIES", 10)
    drugs = [("opioid", f"{i:011d}") for i in range(20_000)]
    reports_df, catalog_df = (
        table("drug_class string, ndc string", rows) for rows in (drugs, drugs[::10])
    )
    shuffled_row_counts = []

    def aggregate(df):
        shuffled_row_counts.append(df.count())
        return df.distinct()

    assert (
        collect_sorted_rows(
            catalogs.aggregate_catalog_matches(reports_df, catalog_df, aggregate)
        )
        == drugs[::10]
    )
    assert shuffled_row_counts[0] < 2_400


def test_group_median_is_exact_for_hot_and_regular_keys(spark, table):
    rng = random.Random(1)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(400)],
        "odd": [rng.randint(-5, 5) for _ in range(301)],
        "split": [1] * 50 + [4] * 50,
        "copies": [2.5] * 90,
        "few": [3, 1],
    }
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = table(
        "key string, value double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    with_median_df = skew.with_group_median(
        session.createDataFrame(df.toArrow()), ["key"], "value", "median"
    )
    assert collect_sorted_rows(
        with_median_df.groupBy("key", "median").agg(count("*"))
    ) == sorted(
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    )
