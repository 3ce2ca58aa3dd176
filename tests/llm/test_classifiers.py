import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, min_by, sequence, when

from rxtrends.llm import queries, recipes, subword_model, toxicity, words
from rxtrends.llm.language import fit_language_model, identify_languages
from rxtrends.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm import samples

# Made-up words that stand in for toxic terms.
INSULTS = ["grubbleworth", "snorgfacing", "dweezlebrat"]


def insulting(seed: int, length: int, insults: list[str] = INSULTS) -> str:
    sampled_insults = random.Random(seed).choices(insults, k=2 + length // 30)
    return " ".join([samples.prose(seed, length), *sampled_insults])


@pytest.fixture(scope="module")
def toxicity_model(spark, table):
    texts = [
        (n, (insulting if n % 5 == 0 else samples.prose)(n, 30 + n % 90))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (999, 1),
    ]
    return fit_toxicity_model(
        samples.documents(spark, texts), table("doc_id bigint, toxic int", labels)
    )


@pytest.fixture(scope="module")
def language_model(documents):
    return fit_language_model(documents)


def test_toxicity_has_high_precision_and_recall_on_held_out_labels(spark, large_dir):
    scored_df = queries.document_toxicity(spark, large_dir).where("held_out")
    results = scored_df.join(
        recipes.load(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    true_positives = (results.predicted & results.toxic).sum()
    assert true_positives / results.toxic.sum() > 0.9
    assert true_positives / results.predicted.sum() > 0.9


def test_detects_unseen_misspellings_at_end_of_long_text(spark, toxicity_model):
    misspelled = ["grubleworth", "SNORGFACIN", "dweeezlebratt"]
    texts = [
        (0, insulting(1_000, 40, misspelled)),
        (1, insulting(1_001, 30_000, misspelled)),
    ]
    docs = samples.documents(spark, [*texts, (2, samples.prose(1_002, 40))])
    predictions_df = score_toxicity(docs, toxicity_model).select("doc_id", "predicted")
    assert sorted(predictions_df.collect()) == [(0, 1), (1, 1), (2, 0)]


def test_non_toxic_edge_case_rows_are_scored_and_retained(odd_docs, toxicity_model):
    scored_rows = score_toxicity(odd_docs, toxicity_model).collect()
    assert len(scored_rows) == len(samples.make_edge_case_rows())
    assert all(
        0 <= row.score < 0.3 and (row.text or row.score == 0) for row in scored_rows
    )
    assert samples.collect_multiset(
        drop_toxic(odd_docs, toxicity_model)
    ) == samples.collect_multiset(odd_docs)
    assert score_toxicity(odd_docs.limit(0), toxicity_model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0), ([(10, 0)], 0), ([(10, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(odd_docs, table, labels, score):
    model = fit_toxicity_model(odd_docs, table("doc_id bigint, toxic int", labels))
    assert {
        row.score for row in score_toxicity(odd_docs, model).collect() if row.text
    } == {score}


def test_training_sample_is_balanced_and_within_row_and_byte_limits(documents):
    labels = documents.select("doc_id", col("lang").alias("label"))
    row_limited = subword_model.sample_labelled(documents, labels, 200, 10**9)
    assert len(row_limited.texts) == 200 and np.bincount(row_limited.classes).min() > 30
    assert row_limited.weights.sum() == pytest.approx(documents.count())
    byte_limited = subword_model.sample_labelled(documents, labels, 200, 50_000)
    assert 35_000 < len(words.to_bytes(byte_limited.texts)[0]) <= 50_000


def test_duplicate_rows_do_not_change_training_sample(documents):
    def collect_sample(docs):
        labels = docs.select("doc_id", col("lang").alias("label"))
        texts, classes, weights, _ = subword_model.sample_labelled(
            docs, labels, 50, 40_000
        )
        return texts.to_pylist(), classes.tolist(), weights.tolist()

    expected = collect_sample(documents)
    num_copies = when(col("text") == expected[0][0], 500).otherwise(1)
    assert (
        collect_sample(
            documents.withColumn("copy", explode(sequence(lit(1), num_copies)))
        )
        == expected
    )


def test_chunked_scoring_averages_same_embeddings_as_training(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 2_000)
    texts = pa.array([row[1] for row in samples.make_edge_case_rows()])
    embeddings = np.random.default_rng(0).normal(
        size=(1 << toxicity.SETTINGS.bucket_bits, 2)
    )
    bags = [
        subword_model._build_ngram_bag(texts[n : n + 1], toxicity.SETTINGS)
        for n in range(len(texts))
    ]
    expected = np.array([weights @ embeddings[buckets] for buckets, weights in bags])
    actual = subword_model.average_embeddings(texts, embeddings, toxicity.SETTINGS)
    assert actual == pytest.approx(expected, abs=1e-6)


def test_language_id_is_accurate_and_calibrated_on_held_out_texts(
    spark, small_dir, documents
):
    predictions_df = queries.document_languages(spark, small_dir).where("held_out")
    results = predictions_df.join(documents, "doc_id").toPandas()
    is_correct = results.lang_pred == results.lang
    assert is_correct.mean() > 0.98 and is_correct[~results.rejected].mean() >= 0.99
    assert results.rejected.mean() < 0.05
    assert results.score.mean() == pytest.approx(is_correct.mean(), abs=0.03)


def test_language_id_uses_full_text_and_rejects_unknown_scripts(
    spark, documents, language_model
):
    long_texts_df = (
        documents.where("n_chars > 2000").groupBy("lang").agg(min_by("text", "doc_id"))
    )
    text_by_lang = dict(long_texts_df.collect())
    rows = [
        (0, text_by_lang["en"][:2_000] + text_by_lang["de"] * 30, "en"),
        (1, "Это совсем другой язык " * 9, "en"),
    ]
    predictions_df = identify_languages(samples.documents(spark, rows), language_model)
    mostly_german, unknown_script = predictions_df.orderBy("doc_id").collect()
    assert (mostly_german.lang_pred, mostly_german.rejected) == ("de", False)
    assert unknown_script.rejected and unknown_script.lang_pred in text_by_lang


def test_trains_on_edge_cases_and_only_texts_without_letters_are_undetermined(odd_docs):
    predictions = identify_languages(odd_docs, fit_language_model(odd_docs)).collect()
    assert len(predictions) == len(samples.make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (("en", "de", "fr") if has_letter else ("und",))
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_language_id_handles_empty_training_set_and_empty_input(
    odd_docs, language_model
):
    predictions_df = identify_languages(odd_docs, fit_language_model(odd_docs.limit(0)))
    assert predictions_df.select(
        "lang_pred", "score", "rejected"
    ).distinct().collect() == [("und", 0, True)]
    assert identify_languages(odd_docs.limit(0), language_model).collect() == []
