"""Aggregate raw reports into yearly utilization series per drug and rank the top drugs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxtrends.arguments import check_choice, check_positive_int, check_year_range
from rxtrends.domain import (
    CLASS_GROUP_KEYS,
    DRUG_CLASSES,
    FIRST_YEAR,
    GRAIN_KEYS,
    LAST_YEAR,
    NATIONAL,
    NONOPIOID,
    OPIOID,
    STATE,
    TOP_K,
)
from rxtrends.functions.drug_codes import LEGACY, PADDED
from rxtrends.operators import totals
from rxtrends.operators.catalogs import filter_by_class
from rxtrends.operators.frames import union_sources
from rxtrends.operators.ranking import top_k
from rxtrends.operators.series import pack_series, pivot_year_columns, unpivot_series
from rxtrends.plans.inputs import load_class_reports, load_series
from rxtrends.plans.outputs import publish_trends
from rxtrends.session import checkpoint, run_concurrently
from rxtrends.sources import delimited
from rxtrends.sources.data_folder import load, record_skipped_lines
from rxtrends.sources.folders import prepare_output_dir, get_class_partition_path
from rxtrends.sources.series_files import write_series


def drug_trends(
    spark: SparkSession,
    data_dir: str,
    drug_class: str,
    grain: str,
    output_dir: str | None = None,
    key_rule: str = PADDED,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute yearly units for each drug in a class, at national or state grain.

    Writes the class's annual totals to ``annual`` and its series to ``<grain>_series``. Raw input
    lines that cannot be parsed are written to ``skipped_lines``.
    """
    check_choice("grain", grain, GRAIN_KEYS)
    check_year_range(first_year, last_year)
    annual_df = totals.annual_totals(
        *load_class_reports(spark, data_dir, [drug_class], key_rule)
    )
    output_root = prepare_output_dir(spark, output_dir)
    record_skipped_lines(spark, data_dir, output_root)
    series_df = publish_trends(
        annual_df, [drug_class], grain, output_root, first_year, last_year
    )
    return unpivot_series(series_df).drop("drug_class")


def opioid_national_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute national units per opioid for each year of the study."""
    return drug_trends(spark, data_dir, OPIOID, NATIONAL, output_dir)


def opioid_state_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute units per opioid and state for each year of the study."""
    return drug_trends(spark, data_dir, OPIOID, STATE, output_dir)


def nonopioid_national_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute national units per non-opioid for each year of the study."""
    return drug_trends(spark, data_dir, NONOPIOID, NATIONAL, output_dir)


def nonopioid_state_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute units per non-opioid and state for each year of the study."""
    return drug_trends(spark, data_dir, NONOPIOID, STATE, output_dir)


def annual_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write total units per class, drug, state and year to ``annual``, and read them back."""
    annual_df = totals.annual_totals(*load_class_reports(spark, data_dir)).drop(
        "reports"
    )
    path = f"{prepare_output_dir(spark, output_dir)}/annual"
    delimited.write_csv(annual_df, path, by=CLASS_GROUP_KEYS)
    return delimited.scan_annual(spark, path, by=CLASS_GROUP_KEYS, multi_line=True)


def trends_from_annual_files(
    spark: SparkSession, annual_dir: str, grain: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``rebuilt_<grain>_series`` from one class's stored annual totals."""
    check_choice("grain", grain, GRAIN_KEYS)
    series_df = pack_series(delimited.scan_annual(spark, annual_dir), GRAIN_KEYS[grain])
    path = f"{prepare_output_dir(spark, output_dir)}/rebuilt_{grain}_series"
    series_df = checkpoint(series_df)
    write_series(series_df, path, GRAIN_KEYS[grain])
    return unpivot_series(series_df)


def legacy_key_trends(
    spark: SparkSession, data_dir: str, key_rule: str = LEGACY
) -> DataFrame:
    """Build both classes' national series with the legacy join key to reproduce earlier results."""
    series_df = totals.build_trend(
        *load_class_reports(spark, data_dir, key_rule=key_rule), NATIONAL
    )
    return unpivot_series(series_df).withColumnRenamed("ndc", "legacy_key")


def trend_year_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each class's national series by year, write it to ``year_table`` and read it back."""
    series_df = load_series(spark, data_dir, NATIONAL)
    output_root = prepare_output_dir(spark, output_dir)
    pivoted_df = pivot_year_columns(checkpoint(series_df))

    def export_class(drug_class: str) -> DataFrame:
        path = get_class_partition_path(output_root, "year_table", drug_class)
        delimited.write_csv_with_header(filter_by_class(pivoted_df, drug_class), path)
        exported_df = delimited.scan_year_table(spark, path)
        return exported_df.select(lit(drug_class).alias("drug_class"), "*")

    return union_sources(
        *run_concurrently(
            spark, *(partial(export_class, name) for name in DRUG_CLASSES)
        )
    )


def top_national_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Return yearly units for the ``k`` most reimbursed drugs in each class."""
    return _build_top_trends(spark, data_dir, NATIONAL, output_dir, k)


def top_state_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` (drug, state) series in each class, ranked across all states."""
    return _build_top_trends(spark, data_dir, STATE, output_dir, k)


def yearly_units_all_drugs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum units per year across all drugs, with and without repairing the swapped columns.

    Writes the repaired totals to ``yearly_units`` as tab-separated year and units.
    """
    raw_df = load(spark, data_dir, "utilization")
    path = f"{prepare_output_dir(spark, output_dir)}/yearly_units"
    yearly_df = checkpoint(totals.compute_yearly_totals(raw_df))
    repaired_df = yearly_df.dropna(subset="units").orderBy("year")
    delimited.write_keyed_tsv(repaired_df, ["year"], "units", path)
    return yearly_df


def _build_top_trends(
    spark: SparkSession, data_dir: str, grain: str, output_dir: str | None, k: int
) -> DataFrame:
    check_positive_int("k", k)
    series_df = load_series(spark, data_dir, grain)
    path = f"{prepare_output_dir(spark, output_dir)}/top_{grain}_series"
    top_df = checkpoint(top_k(series_df, k, CLASS_GROUP_KEYS))
    write_series(top_df, path, GRAIN_KEYS[grain], by=CLASS_GROUP_KEYS)
    return unpivot_series(top_df)
