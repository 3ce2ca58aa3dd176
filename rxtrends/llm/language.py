"""Language identification using hashed subword embeddings, with calibrated rejection."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, element_at, lit, when

from rxtrends.arguments import check_between
from rxtrends.llm import subword_model
from rxtrends.llm.expressions import coalesce_to_empty
from rxtrends.llm.subword_model import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Sample,
    Settings,
    SubwordModel,
)

UNDETERMINED = "und"
SETTINGS = Settings(gram_sizes=(2, 3, 4), blanks=20, epochs=4)

# Every n-th text of each language is held out from training for calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.05, 20, 61)


class LanguageModel(NamedTuple):
    """A classifier with calibrated probabilities and its rejection thresholds.

    Softmax can be overconfident even on an unknown script, so the model also checks n-gram
    coverage: the fraction of a text's n-grams that hash to ``seen`` buckets.
    """

    classifier: SubwordModel
    seen: np.ndarray
    least_score: float = 0.0
    least_familiar: float = 0.0


def fit_language_model(
    docs: DataFrame,
    precision: float = 0.99,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    settings: Settings = SETTINGS,
) -> LanguageModel:
    """Train a ``lang`` classifier on at most ``sample_rows`` texts and ``sample_bytes`` bytes.

    A fifth of the sample is held out to fit the softmax temperature and find the lowest score
    threshold that achieves ``precision``. If every language has fewer than five texts, calibration
    is skipped and the rejection thresholds stay at zero.
    """
    check_between("the precision", precision, 0, 1)
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = subword_model.sample_labelled(
        docs, labels, sample_rows, sample_bytes, settings.seed
    )
    holdout_mask = np.zeros(len(sample.classes), bool)
    for label in range(len(sample.labels)):
        class_indices = np.flatnonzero(sample.classes == label)
        holdout_mask[class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = (
            True
        )
    train_sample = sample.take(~holdout_mask)
    classifier = subword_model.train(train_sample, settings)
    model = LanguageModel(
        classifier, subword_model.get_seen_bucket_mask(classifier, train_sample)
    )
    return (
        _calibrate(model, sample.take(holdout_mask), precision)
        if holdout_mask.any()
        else model
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and a low-confidence flag ``rejected``.

    Each prediction depends only on the document's full text. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten. Ties are broken by
    lexicographic order of the language. A text that is null or has no letters is labelled ``und``
    with score 0 and rejected, as is every text if the model is empty.
    """
    labels = model.classifier.labels
    defaults = {
        "lang_pred": lit(UNDETERMINED),
        "score": lit(0.0),
        "rejected": lit(True),
    }
    if not labels:
        return docs.withColumns(defaults)
    outputs = subword_model.predict_probabilities(
        docs.sparkSession, model.classifier, col("text"), model.seen
    )
    # Stage the outputs in lang_pred, which is overwritten anyway, to avoid column name collisions.
    probabilities = F.slice("lang_pred", 1, len(labels))
    coverage = element_at("lang_pred", -1)
    score = array_max(probabilities)
    predictions = {
        "lang_pred": element_at(
            lit(labels), array_position(probabilities, score).cast("int")
        ),
        "score": score,
        "rejected": (score < model.least_score) | (coverage < model.least_familiar),
    }
    has_letter = coalesce_to_empty("text").rlike(r"\p{L}")
    return docs.withColumn("lang_pred", outputs).withColumns(
        {
            name: when(has_letter, value).otherwise(defaults[name])
            for name, value in predictions.items()
        }
    )


def _calibrate(
    model: LanguageModel, holdout: Sample, precision: float
) -> LanguageModel:
    classifier = model.classifier
    count = len(holdout.classes)
    table = np.column_stack([classifier.embeddings, model.seen])
    averages = subword_model.average_embeddings(
        holdout.texts, table, classifier.settings
    )
    logits = averages[:, :-1] @ classifier.output + classifier.bias
    coverage = averages[:, -1]

    # Smooth the targets as in Platt scaling, or an error-free holdout would cause overconfidence.
    targets = np.full(logits.shape, 1 / (count + 2) / logits.shape[1])
    targets[np.arange(count), holdout.classes] += 1 - 1 / (count + 2)

    def log_loss(temperature: float) -> float:
        return -(
            targets * np.log(subword_model.softmax(logits / temperature) + 1e-300)
        ).sum()

    temperature = float(min(_TEMPERATURES, key=log_loss))
    scores = subword_model.softmax(logits / temperature).max(axis=1)
    score_order = np.argsort(-scores)
    cumulative_correct = np.cumsum(
        (logits.argmax(axis=1) == holdout.classes)[score_order]
    )
    valid_thresholds = scores[score_order][
        cumulative_correct >= precision * np.arange(1, count + 1)
    ]
    # If the whole holdout meets the target precision, cap the threshold at 0.5.
    min_score = valid_thresholds.min(
        initial=0.5 if cumulative_correct[-1] >= precision * count else 1.0
    )
    calibrated = classifier._replace(
        output=classifier.output / temperature, bias=classifier.bias / temperature
    )
    min_coverage = np.quantile(coverage, 1 - precision) / 2
    return LanguageModel(calibrated, model.seen, float(min_score), float(min_coverage))
