"""Default configuration for running the operators on the tables in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from rxtrends.arguments import InvalidArgument
from rxtrends.llm.mixing import MixtureLevel
from rxtrends.llm.subword_model import SubwordModel
from rxtrends.llm.toxicity import fit_toxicity_model
from rxtrends.sources.data_folder import resolve_input_path

NEIGHBORS = 20
SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"

# Sources grouped by domain. Unlisted sources are treated as web crawls.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12", "src13"),
    "wikis": ("src14", "src15", "src16"),
    "forums": ("src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.2, "wikis": 0.2, "forums": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.14}
OTHER_LANGUAGE_WEIGHT = 0.02


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(resolve_input_path(spark, data_dir, table))


def is_held_out() -> Column:
    """Flag the 25% of documents that are held out from classifier training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return fold.eqNullSafe(2).alias("held_out")


def select_query_vectors(embeddings: DataFrame) -> DataFrame:
    """Select every 20th vector ID as a query for nearest-neighbor search."""
    return embeddings.filter(col("vec_id") % 20 == 0)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    labels = load(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(load(spark, data_dir, "documents"), labels)


def mixture_levels() -> Sequence[MixtureLevel]:
    """Return the domain, language and source levels. Sources get equal weight at any size."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return (
        MixtureLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel(col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(col("source")),
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InvalidArgument(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return f"{directory}/{TOKENIZER_FILE}"
