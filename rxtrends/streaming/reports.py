"""Streaming jobs that aggregate, rank and ingest incoming reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from rxtrends.arguments import check_positive_int
from rxtrends.domain import FIRST_YEAR, LAST_YEAR, OPIOID, TOP_K
from rxtrends.functions.measures import sum_or_zero
from rxtrends.operators.catalogs import DRUG_KEY, with_class_keys
from rxtrends.operators.cleaning import get_usable_reports
from rxtrends.operators.frames import union_sources
from rxtrends.operators.ranking import top_k_per_group
from rxtrends.operators.series import slice_years
from rxtrends.operators.totals import annual_totals, aggregate_listed_drugs
from rxtrends.plans.inputs import load_catalog
from rxtrends.session import run_concurrently
from rxtrends.sources.folders import prepare_output_dir
from rxtrends.sources.keyed_table import KeyedTable
from rxtrends.sources.report_files import parse_by_position
from rxtrends.streaming.runner import (
    append_to_table,
    upsert_streaming_aggregate,
    read_table_stream,
)

_RANKING = "year int, rank int, ndc string, units double"


def stream_annual_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain units and report counts per class, drug, state and year in ``annual_totals``."""
    raw_reports = read_table_stream(spark, data_dir, "utilization", files_per_batch)
    totals = annual_totals(
        with_class_keys(get_usable_reports(raw_reports)), load_catalog(spark, data_dir)
    )
    folder = f"{prepare_output_dir(spark, output_dir)}/annual_totals"
    return upsert_streaming_aggregate(totals, folder, [*DRUG_KEY, "state", "year"])


def stream_top_drugs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Maintain each year's top ``k`` opioids by reimbursed units in ``top_drugs/ranking``.

    Totals are stored for all drugs, because a report with negative units can drop a drug out of
    the top ``k``. After each micro-batch, only the affected years are re-ranked.
    """
    check_positive_int("k", k)
    raw_reports = read_table_stream(spark, data_dir, "utilization", files_per_batch)
    reports = with_class_keys(
        slice_years(get_usable_reports(raw_reports), FIRST_YEAR, LAST_YEAR), [OPIOID]
    )
    catalog = load_catalog(spark, data_dir, [OPIOID])
    totals = aggregate_listed_drugs(reports, catalog, ["year"]).select(
        "ndc", "year", "units"
    )
    folder = f"{prepare_output_dir(spark, output_dir)}/top_drugs"
    ranking_table = KeyedTable(spark, f"{folder}/ranking", ["year", "rank"], _RANKING)

    def update_ranking(totals_table: KeyedTable, label: str) -> None:
        affected_totals = totals_table.read_matching(
            totals_table.read_batch(label).select("year")
        )
        top_drugs = top_k_per_group(affected_totals, ["year"], "units", ["ndc"], k)
        ranking_table.upsert(top_drugs.select("year", "rank", "ndc", "units"), label)

    upsert_streaming_aggregate(totals, folder, ["ndc", "year"], update_ranking)
    return ranking_table.read()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new lines to the accepted and rejected tables in ``ingested``, and count per file."""
    parsed = parse_by_position(
        read_table_stream(spark, data_dir, "utilization_lines", files_per_batch)
    )
    output_path = f"{prepare_output_dir(spark, output_dir)}/ingested"
    ingested_dfs = run_concurrently(
        spark,
        partial(append_to_table, parsed.accepted, f"{output_path}/accepted"),
        partial(append_to_table, parsed.rejected, f"{output_path}/rejected"),
    )
    return (
        union_sources(*ingested_dfs, fill=True)
        .groupBy("file_name")
        .agg(
            count_if(col("reason").isNull()).alias("accepted"),
            count("reason").alias("rejected"),
            sum_or_zero(col("units")).alias("units"),
        )
    )
