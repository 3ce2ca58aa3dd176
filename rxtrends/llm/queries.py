"""Queries that run each operator on a data directory's ``documents`` or ``embeddings`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rxtrends.llm import recipes
from rxtrends.llm.adaptive_search import build_index, nearest_neighbors
from rxtrends.llm.block_max_search import exact_top_k
from rxtrends.llm.expressions import coalesce_to_empty
from rxtrends.llm.language import fit_language_model, identify_languages
from rxtrends.llm.license_scan import scan_licenses
from rxtrends.llm.mixing import sample_mixture
from rxtrends.llm.packing import pack_documents
from rxtrends.llm.recipes import NEIGHBORS, SHARDS, is_held_out, load
from rxtrends.llm.secret_models import fit_randomness_model, generate_training_samples
from rxtrends.llm.secret_scan import scan_secrets
from rxtrends.llm.sharding import shuffle_into_shards, write_shards
from rxtrends.llm.simhash import simhash_groups
from rxtrends.llm.toxicity import score_toxicity


def approximate_neighbors(
    spark: SparkSession, data_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Return the approximate top-k neighbors by inner product for every 20th vector."""
    embeddings = load(spark, data_dir, "embeddings")
    return nearest_neighbors(
        build_index(embeddings), recipes.select_query_vectors(embeddings), k
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, most restrictive license category and sentence ids."""
    scanned_df = scan_licenses(load(spark, data_dir, "documents"))
    return scanned_df.select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the 75% training split."""
    docs = load(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out(), "lang_pred", "score", "rejected"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of fixed-pattern matches."""
    docs = load(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = load(spark, data_dir, "documents")
    pieces = pack_documents(docs, recipes.tokenizer_path(tokenizer_dir))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = SHARDS,
) -> DataFrame:
    """Write shuffled documents to shards with equal row counts and return the shard assignments."""
    docs = load(spark, data_dir, "documents")
    text_bytes = coalesce_to_empty("text").cast("binary")
    return write_shards(shuffle_into_shards(docs, shards), output_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def training_mixture(
    spark: SparkSession, data_dir: str, budget_share: float = 1.0, max_epochs: int = 2
) -> DataFrame:
    """Return the documents and epochs sampled with preset domain, language and source weights."""
    docs = load(spark, data_dir, "documents")
    levels = recipes.mixture_levels()
    mixture_df = sample_mixture(docs, levels, budget_share, max_epochs)
    return mixture_df.select(
        "doc_id", levels[0].node.alias("domain"), "lang", "source", "epoch", "tokens"
    )


def top_scoring_vectors(
    spark: SparkSession, data_dir: str, k: int = NEIGHBORS
) -> DataFrame:
    """Return the exact top-k neighbors by quantized inner product for every 20th vector."""
    embeddings = load(spark, data_dir, "embeddings")
    return exact_top_k(embeddings, recipes.select_query_vectors(embeddings), k)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = load(spark, data_dir, "documents")
    scored_df = score_toxicity(docs, recipes.build_toxicity_model(spark, data_dir))
    return scored_df.select("doc_id", is_held_out(), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum document id in its near-duplicate group."""
    groups = simhash_groups(load(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
