"""Toxicity scoring with subword embeddings, which also recognise misspelled insults."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from rxtrends.arguments import check_between
from rxtrends.llm import subword_model
from rxtrends.llm.subword_model import SAMPLE_BYTES, SAMPLE_ROWS, Settings, SubwordModel
from rxtrends.session import checkpoint

THRESHOLD = 0.3
SETTINGS = Settings(gram_sizes=(4, 5, 6), blanks=400, epochs=8, dimensions=8)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    settings: Settings = SETTINGS,
) -> SubwordModel:
    """Train on the documents whose ``toxic`` label is 0 or 1; all others are ignored.

    The training sample is capped at ``sample_rows`` texts and ``sample_bytes`` bytes. It is as
    balanced as the labels allow, and the bias is then corrected to match the true class priors.
    """
    toxic = col("toxic").cast("int")
    labelled = (
        labels.filter(toxic.isin(0, 1))
        .select("doc_id", toxic.alias("label"))
        .distinct()
    )
    labelled = checkpoint(
        labelled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = subword_model.sample_labelled(
        docs, labelled, sample_rows, sample_bytes, settings.seed
    )
    model = subword_model.train(sample, settings)
    class_weights = np.bincount(sample.classes, sample.weights) / np.bincount(
        sample.classes
    )
    return model._replace(bias=model.bias + np.log(class_weights))


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 0 or 1.

    All rows are preserved, including duplicates, and existing columns with these names are
    overwritten. Null or empty texts score 0. If the model was trained without toxic examples, all
    texts score 0; if it was trained without clean examples, all non-empty texts score 1.
    """
    check_between("the threshold", threshold, 0, 1)
    scored = docs.withColumn("score", _score(docs, model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, leaving the schema unchanged."""
    check_between("the threshold", threshold, 0, 1)
    return docs.filter(_score(docs, model) < threshold)


def _score(docs: DataFrame, model: SubwordModel) -> Column:
    if 1 not in model.labels:
        return lit(0.0)
    probabilities = subword_model.predict_probabilities(
        docs.sparkSession, model, col("text")
    )
    return when(col("text") != "", probabilities[model.labels.index(1)]).otherwise(0.0)
