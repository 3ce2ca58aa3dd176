"""Shared loaders that read a data directory into classified reports and time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxtrends.arguments import check_choice
from rxtrends.domain import DRUG_CLASSES, FIRST_YEAR, LAST_YEAR
from rxtrends.functions.drug_codes import KEY_RULES, PADDED
from rxtrends.operators.catalogs import build_catalog_entries, with_class_keys
from rxtrends.operators.cleaning import clean_reports, get_usable_reports
from rxtrends.operators.series import slice_years
from rxtrends.operators.totals import annual_totals, build_trend
from rxtrends.sources.data_folder import LIST_TABLES, load


def load_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reports(load(spark, data_dir, "utilization"))


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = DRUG_CLASSES,
    key_rule: str = PADDED,
) -> DataFrame:
    """Load the catalog entries for the given drug classes."""
    check_choice("key_rule", key_rule, KEY_RULES)
    for drug_class in classes:
        check_choice("drug_class", drug_class, DRUG_CLASSES)
    catalogs = {
        drug_class: load(spark, data_dir, LIST_TABLES[drug_class])
        for drug_class in classes
    }
    return build_catalog_entries(catalogs, key_rule)


def load_class_reports(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = DRUG_CLASSES,
    key_rule: str = PADDED,
) -> tuple[DataFrame, DataFrame]:
    """Load the usable reports with per-class join keys, and the catalog to filter them by."""
    catalog = load_catalog(spark, data_dir, classes, key_rule)
    reports = get_usable_reports(load(spark, data_dir, "utilization"))
    return with_class_keys(reports, classes, key_rule), catalog


def load_annual_totals(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = DRUG_CLASSES
) -> DataFrame:
    """Load total units per class, catalog drug, state and year within the study period."""
    reports, catalog = load_class_reports(spark, data_dir, classes)
    return annual_totals(slice_years(reports, FIRST_YEAR, LAST_YEAR), catalog).drop(
        "reports"
    )


def load_series(
    spark: SparkSession,
    data_dir: str,
    grain: str,
    classes: Sequence[str] = DRUG_CLASSES,
) -> DataFrame:
    """Load the time series of each catalog drug at national or state grain."""
    return build_trend(*load_class_reports(spark, data_dir, classes), grain)
