"""Test that results are unchanged with skewed keys and lookup tables too large to broadcast."""

import pytest

from rxtrends.llm import recipes, rows
from rxtrends.llm.block_max_search import exact_top_k
from rxtrends.llm.mixing import sample_mixture
from rxtrends.llm.packing import pack_documents
from rxtrends.llm.sharding import shuffle_into_shards
from rxtrends.llm.simhash import drop_near_duplicates
from rxtrends.operators import skew
from tests.llm import samples


@pytest.fixture(scope="module")
def skewed_docs(spark):
    """Return documents where a third share one text and source, and a third are identical rows."""
    same_text_rows = [(100 + n, samples.prose(1, 30), "en", "src0") for n in range(50)]
    duplicate_rows = [(200, samples.prose(2, 30), "de", "src1")] * 50
    return samples.documents(
        spark, samples.make_edge_case_rows() + same_text_rows + duplicate_rows
    )


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        lambda docs: sample_mixture(docs, recipes.mixture_levels(), 0.1),
    ],
    ids=["simhash", "mixing"],
)
def test_salted_joins_return_same_documents(skewed_docs, monkeypatch, operator):
    expected = samples.collect_multiset(operator(skewed_docs))
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    assert samples.collect_multiset(operator(skewed_docs)) == expected


def test_packing_and_sharding_preserve_all_rows_of_hot_key(skewed_docs, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_OF_ONE_ID", 20)
    sharded_df = shuffle_into_shards(skewed_docs, 4)
    assert samples.collect_multiset(
        sharded_df.select("doc_id")
    ) == samples.collect_multiset(skewed_docs.select("doc_id"))
    assert (
        max(samples.collect_multiset(sharded_df.select("shard", "slot")).values()) == 1
    )
    pieces_df = pack_documents(skewed_docs, recipes.tokenizer_path(), group_pieces=10)
    positions = (
        pieces_df.filter("doc_id = 200").select("sequence_id", "offset").collect()
    )
    assert len(set(positions)) == 50
    assert len({position.sequence_id >> 32 for position in positions}) > 1


def test_duplicate_vectors_occupy_multiple_top_k_ranks(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_OF_ONE_ID", 20)
    embeddings_df = samples.embeddings(
        spark, [(0, [1.0]), (2, [3.0]), (3, [1.0]), *[(1, [2.0])] * 50]
    )
    top_k_df = exact_top_k(
        embeddings_df, recipes.select_query_vectors(embeddings_df), 3, segment_docs=10
    )
    assert [row.vec_id for row in top_k_df.orderBy("rank").collect()] == [2, 1, 1]
