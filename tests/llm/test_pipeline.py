import re

import pytest

import corpus_pipeline
from rxtrends.llm import recipes


def test_applies_all_stages_and_reuses_outputs_on_rerun(
    spark, small_dir, documents, tmp_path
):
    pieces = corpus_pipeline.run(spark, small_dir, str(tmp_path)).collect()
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/corpus/{name}/*") for name in stage_names
    ]
    assert all(docs.dtypes == documents.dtypes for docs in stage_outputs[:-1])
    non_toxic, deduplicated, redacted, mixed = (
        {r.doc_id: r for r in docs.collect()} for docs in stage_outputs[:-1]
    )

    labels = recipes.load(spark, small_dir, "labels").collect()
    assert sum((row.doc_id in non_toxic) != row.toxic for row in labels) > 0.95 * len(
        labels
    )
    assert deduplicated.keys() < non_toxic.keys()
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    assert all(
        row == deduplicated[row.doc_id] or "[SECRET]" in row.text
        for row in redacted.values()
    )
    assert not any(re.search("[0-9a-f]{24}", row.text) for row in redacted.values())
    assert all(row.n_chars == len(row.text) for row in redacted.values())
    tokens_before, tokens_after = (
        sum(len(r.text.split()) + 1 for r in docs.values())
        for docs in (redacted, mixed)
    )
    assert 0.8 <= tokens_after / tokens_before < 0.87 and stage_outputs[
        3
    ].count() == len(mixed)
    assert {piece.doc_id for piece in pieces} == mixed.keys()

    files = sorted(tmp_path.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, small_dir, str(tmp_path)).count() == len(pieces)
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_uncommitted_output_is_neither_read_nor_deleted(
    spark, small_dir, documents, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline.folders, "mark_done", raise_interrupted)
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    uncommitted_files = set(tmp_path.rglob("*.parquet"))
    assert (
        corpus_pipeline.run(spark, small_dir, str(tmp_path)).count()
        == documents.count()
    )
    assert uncommitted_files and uncommitted_files < set(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize(
    "setting, value",
    [("DOMAIN_WEIGHTS", {"web": 1.0}), ("DOMAIN_SOURCES", {"books": ("src1",)})],
)
def test_mixture_config_change_reruns_only_mixing_and_downstream_stages(
    spark, small_dir, tmp_path, monkeypatch, setting, value
):
    stages = [
        (name, lambda spark, docs, data_dir: docs) for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.run(spark, small_dir, str(tmp_path))
    monkeypatch.setattr(recipes, setting, value)
    corpus_pipeline.run(spark, small_dir, str(tmp_path))
    attempt_counts = [
        len(list((tmp_path / "corpus" / name).iterdir())) for name, _ in stages
    ]
    assert attempt_counts == [1, 1, 1, 2, 2]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(
    spark, small_dir, odd_docs, name, stage
):
    result_df = stage(spark, odd_docs, small_dir)
    assert result_df.collect()
    assert (
        result_df.dtypes == odd_docs.dtypes
        or (name, stage) == corpus_pipeline.STAGES[-1]
    )
    assert stage(spark, odd_docs.limit(0), small_dir).collect() == []
