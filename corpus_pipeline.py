"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, and all handle nulls, empty and long texts, duplicate rows and empty tables.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct, when

from rxtrends.llm import recipes
from rxtrends.llm.mixing import sample_mixture
from rxtrends.llm.packing import pack_documents
from rxtrends.llm.secret_models import fit_randomness_model, generate_training_samples
from rxtrends.llm.secret_scan import redact_secrets
from rxtrends.llm.simhash import drop_near_duplicates
from rxtrends.llm.toxicity import drop_toxic
from rxtrends.sources import folders
from rxtrends.sources.data_folder import resolve_input_path

# Fraction of the cleaned corpus's tokens to sample into the mixture.
MIXTURE_SHARE = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.3 or higher.

    The model is trained on the labels in ``sf_dir``. Null and empty texts are kept.
    """
    return drop_toxic(docs, recipes.build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster.

    Texts that contain no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, keeping all rows. Rows with no secrets or with null text are unchanged."""
    # Carry the original text in a struct so that n_chars is recomputed only for redacted rows.
    with_original = docs.withColumn("n_chars", struct("n_chars", "text"))
    redacted = redact_secrets(
        with_original, fit_randomness_model(generate_training_samples(docs))
    )
    updated_length = when(col("text") != col("n_chars.text"), length("text"))
    return redacted.withColumn("n_chars", coalesce(updated_length, "n_chars.n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample groups that exceed their target weight.

    Sampling is capped at one epoch, so it introduces no duplicates. A null language or source forms
    its own group, and a null or empty text counts as one token.
    """
    records = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("original")
    )
    mixed = sample_mixture(
        records, recipes.mixture_levels(), MIXTURE_SHARE, max_epochs=1
    )
    return mixed.select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's token ids, checksum and position.

    Null text is treated as empty.
    """
    return pack_documents(docs, recipes.tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, writing each stage's output as Parquet.

    A rerun with the same ``output_dir`` and unchanged input skips completed stages. Changing the
    mixture or tokenizer invalidates only the stage that uses it and the downstream stages. Each
    attempt writes to its own directory under ``corpus/<stage>``, so nothing is overwritten.
    """
    input_paths = [
        resolve_input_path(spark, sf_dir, table) for table in ("documents", "labels")
    ]
    version = folders.fingerprint(spark, input_paths)
    stage_settings = {
        "source_mixing": (MIXTURE_SHARE, recipes.mixture_levels()),
        "best_fit_packing": recipes.tokenizer_path(),
    }
    output_root = folders.prepare_output_dir(spark, output_dir)
    docs = recipes.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        version = folders.compute_digest(version, name, stage_settings.get(name))
        attempt_dir = _resolve_attempt_dir(
            spark, f"{output_root}/corpus/{name}", version
        )
        if not folders.is_done(spark, attempt_dir, version):
            stage(spark, docs, sf_dir).write.parquet(attempt_dir)
            folders.mark_done(spark, attempt_dir, version)
        docs = spark.read.parquet(attempt_dir)
    return docs


def _resolve_attempt_dir(spark: SparkSession, stage_dir: str, version: str) -> str:
    """Return the directory of a completed attempt for ``version``, or a new path if none exists."""
    attempt_dirs = (
        f"{stage_dir}/{name}" for name in folders.list_directory(spark, stage_dir)
    )
    completed_dirs = (
        path for path in attempt_dirs if folders.is_done(spark, path, version)
    )
    return next(completed_dirs, f"{stage_dir}/{uuid.uuid4().hex}")
