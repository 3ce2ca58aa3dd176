"""A classifier that scores a drug's similarity to the listed opioids, based on its reports.

It is a logistic regression on character n-grams of the product names and on binned measures. The
drug code is excluded from the features, since neighboring codes would leak the label.
"""

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    rint,
    substring,
    trim,
    try_divide,
    upper,
)

from rxtrends.functions.drug_codes import ndc_from_code
from rxtrends.functions.text import to_number
from rxtrends.operators.frames import compute_once
from rxtrends.session import checkpoint

HOLDOUT_MODULUS = 5
_NUM_FEATURES = 1 << 15
_MAX_TOKENS = 1 << 17
_NGRAM_LENGTH = 4
_BINS_PER_LOG_UNIT = 2


class ScoringResult(NamedTuple):
    """Each drug's ``listed``, ``held_out`` and ``score``, and the fitted model.

    ``model`` is None unless the training data contains both classes.
    """

    rows: DataFrame
    model: PipelineModel | None


def score_drugs(reports: DataFrame, listed_codes: DataFrame) -> ScoringResult:
    """Score each drug in the usable reports. Hold out one product in five with all its packages."""
    labels = listed_codes.select("ndc", lit(True).alias("listed")).distinct()
    product_code = substring("ndc", 1, 9).cast("long")
    drugs = checkpoint(
        _extract_drug_tokens(reports)
        .join(labels, "ndc", "left")
        .fillna({"listed": False})
        .withColumn("held_out", product_code % HOLDOUT_MODULUS == 0)
    )
    train_df = drugs.filter(~col("held_out")).withColumn(
        "label", col("listed").cast("double")
    )
    positive_rate = train_df.agg(avg("label")).first()[0] or 0.0
    if positive_rate in (0.0, 1.0):
        return ScoringResult(
            drugs.drop("tokens").withColumn("score", lit(positive_rate)), None
        )
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.002, standardization=False, maxIter=25, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    score = vector_to_array("probability")[1].alias("score")
    return ScoringResult(
        model.transform(drugs).select("ndc", "listed", "held_out", score), model
    )


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC of the holdout set."""
    holdout_df = scores.filter("held_out").withColumn(
        "label", col("listed").cast("double")
    )
    counts = holdout_df.agg(
        count_if("listed").alias("listed"), count_if(~col("listed")).alias("unlisted")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(holdout_df) if all(counts.first()) else None
    return counts.withColumn("area_under_curve", lit(auc).cast("double"))


def _extract_drug_tokens(reports: DataFrame) -> DataFrame:
    """Collect each drug's distinct tokens, hashing them first to bound their cardinality."""
    units = col("units")
    measures = {
        "size": ln(try_divide(units, to_number(col("prescriptions")))),
        "price": ln(try_divide(to_number(col("total_amount")), units)),
    }
    name_variants = (
        compute_once(reports, ndc=ndc_from_code(col("ndc")))
        .dropna(subset="ndc")
        .groupBy("ndc", upper(trim(coalesce("product_name", lit("")))).alias("name"))
        .agg(*(avg(value).alias(measure) for measure, value in measures.items()))
    )
    ngrams = regexp_extract_all("name", lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))"), 1)
    tokens = concat(ngrams, array("name", *map(_bin_token, measures)))
    return (
        name_variants.select("ndc", explode(tokens).alias("token"))
        .groupBy("ndc")
        .agg(collect_set(pmod(F.hash("token"), _MAX_TOKENS)).alias("tokens"))
    )


def _bin_token(measure: str) -> Column:
    return concat_ws(":", lit(measure), rint(col(measure) * _BINS_PER_LOG_UNIT))
