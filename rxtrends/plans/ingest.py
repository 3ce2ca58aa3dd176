"""Ingest report files and drug lists. Invalid lines are quarantined in ``rejected`` with a reason."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from rxtrends.arguments import check_positive_int
from rxtrends.domain import DRUG_CLASSES, NATIONAL, NONOPIOID, OPIOID
from rxtrends.operators import catalogs
from rxtrends.operators.cleaning import (
    clean_reports,
    filter_raw_by_year,
    filter_usable_parsed_reports,
)
from rxtrends.operators.frames import union_sources
from rxtrends.operators.series import unpivot_series
from rxtrends.operators.totals import annual_totals
from rxtrends.plans.inputs import load_catalog, load_clean_reports
from rxtrends.plans.outputs import publish_trends
from rxtrends.session import run_concurrently
from rxtrends.sources import folders
from rxtrends.sources.data_folder import (
    compute_input_version,
    load,
    load_list_lines,
    load_population,
)
from rxtrends.sources.lines import ParsedLines, read_numbered_lines
from rxtrends.sources.list_files import parse_opioid_lines, parse_product_lines
from rxtrends.sources.report_files import parse_by_header, parse_by_position

_LIST_PARSERS = {OPIOID: parse_opioid_lines, NONOPIOID: parse_product_lines}


def read_utilization_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read report files by column position, repairing the years with swapped columns."""
    parsed = parse_by_position(load(spark, data_dir, "utilization_lines"))
    return _quarantine_rejected(
        parsed, folders.prepare_output_dir(spark, output_dir), "reports_by_position"
    )


def read_utilization_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read report files by header name, so that each file may have its own column order."""
    parsed = parse_by_header(load(spark, data_dir, "utilization_lines"))
    return _quarantine_rejected(
        parsed, folders.prepare_output_dir(spark, output_dir), "reports_by_header"
    )


def read_opioid_list_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the opioid list files, with or without a header, into typed entries."""
    parsed = parse_opioid_lines(load_list_lines(spark, data_dir, OPIOID))
    return _quarantine_rejected(
        parsed, folders.prepare_output_dir(spark, output_dir), "opioid_list"
    )


def read_product_list_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the non-opioid product lists into entries with normalized NDCs and typed dates."""
    parsed = parse_product_lines(load_list_lines(spark, data_dir, NONOPIOID))
    return _quarantine_rejected(
        parsed, folders.prepare_output_dir(spark, output_dir), "product_lists"
    )


def trends_from_folders(
    spark: SparkSession,
    report_dir: str,
    opioid_dir: str,
    nonopioid_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Build national series for both classes from a report tree and a list directory per class."""
    list_dirs = {OPIOID: opioid_dir, NONOPIOID: nonopioid_dir}
    list_lines = {
        drug_class: read_numbered_lines(spark, path)
        for drug_class, path in list_dirs.items()
    }
    return _build_trends_from_lines(
        read_numbered_lines(spark, report_dir), list_lines, [], output_dir
    )


def trends_from_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build national series for both classes from a batch of raw reports and supplemental lists.

    A drug is included if it appears in the incoming lists or the existing catalog.
    """
    list_lines = {
        drug_class: load_list_lines(spark, data_dir, drug_class)
        for drug_class in DRUG_CLASSES
    }
    existing_keys = load_catalog(spark, data_dir).select(*catalogs.DRUG_KEY)
    return _build_trends_from_lines(
        load(spark, data_dir, "utilization_lines"),
        list_lines,
        [existing_keys],
        output_dir,
    )


def clean_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid reports, repaired and typed, with normalized NDCs."""
    return load_clean_reports(spark, data_dir)


def catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct normalized NDCs per class, with the number of catalog entries for each."""
    return catalogs.build_catalog_keys(load_catalog(spark, data_dir))


def population_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the population table from one column per year to one row per state and year."""
    return load_population(spark, data_dir)


def union_report_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored reports with incoming report files, and aggregate by state and year."""
    incoming_reports = parse_by_header(
        load(spark, data_dir, "utilization_lines")
    ).accepted
    sources = {
        "table": load_clean_reports(spark, data_dir),
        "file": filter_usable_parsed_reports(incoming_reports),
    }
    tagged_reports = (
        reports.select("state", "year", "units", lit(name).alias("source"))
        for name, reports in sources.items()
    )
    row_counts = (
        count_if(col("source") == name).alias(f"{name}_rows") for name in sources
    )
    all_reports = union_sources(*tagged_reports)
    return all_reports.groupBy("state", "year").agg(
        *row_counts, F.sum("units").alias("units")
    )


def load_utilization_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reload_years: Sequence[int] = (2015,),
    only_years: Sequence[int] = (),
) -> DataFrame:
    """Write the cleaned reports to ``reports``, partitioned by year, and summarize each partition.

    Runs a full load unless one has already completed for the same input files, then reloads
    ``reload_years``. Each reload overwrites only its own partition, and only after the new data is
    fully written. Passing ``only_years`` declares that no other year has changed, so those years
    are reloaded instead of repeating the full load.
    """
    years_to_reload = sorted({*reload_years, *only_years})
    for year in years_to_reload:
        check_positive_int("a year to reload", year)
    raw_reports = load(spark, data_dir, "utilization")
    store_dir = f"{folders.prepare_output_dir(spark, output_dir)}/reports"
    version_suffix = "-" + compute_input_version(spark, data_dir, "utilization")
    if not folders.is_done(spark, store_dir, "" if only_years else version_suffix):
        _write_year_partitions(raw_reports, store_dir, "static")
        folders.mark_done(spark, store_dir)
        folders.mark_done(spark, store_dir, version_suffix)
    for year in years_to_reload:
        _write_year_partitions(
            filter_raw_by_year(raw_reports, year), store_dir, "dynamic"
        )
    return (
        spark.read.schema(clean_reports(raw_reports).schema)
        .parquet(store_dir)
        .groupBy("year")
        .agg(
            count("*").alias("reports"),
            count_distinct("state").alias("states"),
            count_distinct("ndc").alias("drugs"),
            F.sum("units").alias("units"),
        )
    )


def _write_year_partitions(
    raw_reports: DataFrame, store_dir: str, overwrite_mode: str
) -> None:
    # Rebalance by year to avoid small files while still splitting large partitions.
    writer = (
        clean_reports(raw_reports).hint("rebalance", "year").write.partitionBy("year")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        store_dir
    )


def _quarantine_rejected(parsed: ParsedLines, output: str, source: str) -> DataFrame:
    return parsed.set_aside(f"{output}/rejected/{source}")


def _build_trends_from_lines(
    report_lines: DataFrame,
    list_lines: dict[str, DataFrame],
    existing_keys: Sequence[DataFrame],
    output_dir: str | None,
) -> DataFrame:
    spark = report_lines.sparkSession
    output = folders.prepare_output_dir(spark, output_dir)
    parsed_reports = parse_by_position(report_lines)
    parsed_lists = {
        drug_class: _LIST_PARSERS[drug_class](lines)
        for drug_class, lines in list_lines.items()
    }
    sources = parsed_lists | {"reports": parsed_reports}
    run_concurrently(
        spark,
        *(
            partial(_quarantine_rejected, parsed, output, name)
            for name, parsed in sources.items()
        ),
    )

    incoming_keys = (
        parsed.accepted.select(lit(drug_class).alias("drug_class"), "ndc")
        for drug_class, parsed in parsed_lists.items()
    )
    keyed_reports = catalogs.with_class_keys(
        filter_usable_parsed_reports(parsed_reports.accepted)
    )
    totals = annual_totals(keyed_reports, union_sources(*existing_keys, *incoming_keys))
    return unpivot_series(publish_trends(totals, DRUG_CLASSES, NATIONAL, output))
