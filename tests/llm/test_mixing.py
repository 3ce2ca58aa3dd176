import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from rxtrends.arguments import InvalidArgument
from rxtrends.llm import queries, recipes
from rxtrends.llm.mixing import MixtureLevel, allocate_quotas, sample_mixture
from rxtrends.llm.rows import SEED
from tests.llm import samples

AVAILABLE_BY_GROUP = {
    ("web", "en"): 10,
    ("web", "de"): 500,
    ("books", "en"): 1_000,
    ("books", None): 1_000,
}


@pytest.mark.parametrize(
    "budget, epochs, quotas",
    [
        (20, 1, [6, 2, 9, 3]),
        # The web/en shortfall is reallocated to its sibling, web/de; books quotas are unaffected.
        (1_000, 1, [10, 390, 450, 150]),
        (1_000, 3, [30, 370, 450, 150]),
        # Quota moves to another domain only once the whole domain is exhausted.
        (1_510, 1, [10, 500, 750, 250]),
        (9_999, 1, [10, 500, 1_000, 1_000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, budget, epochs, quotas
):
    rows = [
        (list(path), available) for path, available in AVAILABLE_BY_GROUP.items()
    ] + [(["spam", "en"], 99)]
    leaves_df = spark.createDataFrame(rows, "path array<string>, supply long")
    levels = [
        MixtureLevel(lit(""), {"web": 2, "books": 3}, 0),
        MixtureLevel(lit(""), {"en": 3}),
    ]
    actual = {
        tuple(row.path): row.quota
        for row in allocate_quotas(leaves_df, levels, budget, epochs).collect()
    }
    assert actual == dict(zip(AVAILABLE_BY_GROUP, quotas)) | {("spam", "en"): 0}


def test_each_leaf_fills_quota_in_seeded_order_epoch_by_epoch(spark):
    rows = [(n, "word " * (n % 9), "en" if n % 4 else "de") for n in range(360)]
    docs = samples.documents(spark, rows)
    mixture_df = sample_mixture(
        docs, [MixtureLevel(col("lang"), {"en": 1, "de": 2})], 1.0, max_epochs=3
    )
    total_tokens = sum(n % 9 + 1 for n in range(360))
    expected = []
    for lang, remaining_quota in {
        "en": total_tokens // 3,
        "de": 2 * total_tokens // 3,
    }.items():
        for epoch in range(3):
            sort_key = xxhash64(xxhash64(lit(SEED), "doc_id", "text"), lit(epoch))
            leaf_docs = docs.filter(col("lang") == lang)
            for row in leaf_docs.orderBy(shiftrightunsigned(sort_key, 1)).collect():
                expected += [(row.doc_id, epoch)] * (remaining_quota > 0)
                remaining_quota -= row.doc_id % 9 + 1
    assert sorted(mixture_df.select("doc_id", "epoch").collect()) == sorted(expected)


def test_mixture_matches_domain_weights_without_python_udfs(spark, large_dir):
    mixture_df = queries.training_mixture(spark, large_dir)
    assert not re.search(
        "Python|Arrow|Exchange hash", samples.get_executed_plan(mixture_df)
    )
    tokens_by_domain = dict(mixture_df.groupBy("domain").sum("tokens").collect())
    fractions = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert fractions == pytest.approx(recipes.DOMAIN_WEIGHTS, abs=0.005)


def test_samples_full_epochs_of_edge_cases_and_handles_empty_input(odd_docs):
    levels = recipes.mixture_levels()
    two_epochs_df = sample_mixture(odd_docs, levels, budget_share=2, max_epochs=2)
    original = samples.collect_multiset(odd_docs.drop("tokens", "epoch"))
    assert (
        samples.collect_multiset(two_epochs_df.drop("tokens", "epoch"))
        == original + original
    )
    assert Counter(row.tokens for row in two_epochs_df.collect() if not row.text) == {
        1: 6
    }
    assert sample_mixture(odd_docs.limit(0), levels).collect() == []


def test_rejects_negative_weights(odd_docs):
    with pytest.raises(InvalidArgument):
        sample_mixture(odd_docs, [MixtureLevel(col("lang"), {"en": -1})])
