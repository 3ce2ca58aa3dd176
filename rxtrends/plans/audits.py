"""Data quality audits of the raw reports and drug catalogs for issues that could distort trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    try_divide,
    when,
)

from rxtrends.domain import NONOPIOID, REPORT_KEY, SWAPPED_YEARS
from rxtrends.functions import drug_codes
from rxtrends.functions.drug_codes import LEGACY, LEGACY_HYPHENS
from rxtrends.operators.cleaning import (
    KEPT,
    clean_reports,
    keep_valid_years,
    with_cleaning_outcome,
)
from rxtrends.operators.frames import compute_once
from rxtrends.operators.skew import with_group_median
from rxtrends.plans.inputs import load_catalog, load_clean_reports
from rxtrends.sources.data_folder import load, record_skipped_lines
from rxtrends.sources.folders import prepare_output_dir


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count raw reports by state, year and cleaning outcome (kept, or the reason for dropping).

    Dropped reports are written unchanged to ``dropped_reports`` with their outcome. Raw file lines
    that are neither reports nor list entries are written to ``skipped_lines``.
    """
    reports = with_cleaning_outcome(load(spark, data_dir, "utilization"))
    output = prepare_output_dir(spark, output_dir)
    record_skipped_lines(spark, data_dir, output)
    dropped_dir = f"{output}/dropped_reports"
    reports.filter(col("outcome") != KEPT).write.mode("overwrite").parquet(dropped_dir)
    total_reports = F.sum("reports").over(Window.partitionBy("state", "year"))
    return (
        reports.groupBy("state", "year", "outcome")
        .agg(count("*").alias("reports"))
        .withColumn("share", col("reports") / total_reports)
    )


def column_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect years with swapped suppression and units columns and compare to ``SWAPPED_YEARS``."""
    flags_in_place = col("flags_in_place")
    flags_in_units = col("flags_in_units")
    is_swapped_year = col("year").isin(*SWAPPED_YEARS)
    return (
        keep_valid_years(load(spark, data_dir, "utilization"))
        .groupBy("year")
        .agg(
            count("*").alias("reports"),
            count_if(col("suppression_used").isin("true", "false")).alias(
                "flags_in_place"
            ),
            count_if(col("units").isin("true", "false")).alias("flags_in_units"),
        )
        .withColumns(
            {
                "looks_exchanged": flags_in_units > flags_in_place,
                "listed": is_swapped_year,
                "misplaced": when(is_swapped_year, flags_in_place).otherwise(
                    flags_in_units
                ),
            }
        )
    )


def repeated_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate report keys, which are double-counted in the trends."""
    return (
        load_clean_reports(spark, data_dir)
        .dropna(subset=["ndc", "quarter"])
        .groupBy(*REPORT_KEY)
        .agg(
            count("*").alias("reports"),
            count_distinct("units").alias("distinct_units"),
            F.min("units").alias("min_units"),
            F.max("units").alias("max_units"),
            F.sum("units").alias("total_units"),
        )
        .filter(col("reports") > 1)
    )


def unit_outliers(
    spark: SparkSession, data_dir: str, factor: float = 10.0
) -> DataFrame:
    """Find reports whose units per prescription exceed ``factor`` times the drug's exact median."""
    raw_reports = load(spark, data_dir, "utilization")
    units_per_prescription = try_divide("units", "prescriptions").alias(
        "per_prescription"
    )
    reports = (
        compute_once(
            clean_reports(raw_reports),
            ndc=col("ndc"),
            prescriptions=col("prescriptions"),
        )
        .filter(
            col("ndc").isNotNull() & (col("units") > 0) & (col("prescriptions") > 0)
        )
        .select(*REPORT_KEY, "units", units_per_prescription)
    )
    ndcs = raw_reports.select(
        drug_codes.ndc_from_code(col("ndc"), check_digits=False).alias("ndc")
    )
    with_median = with_group_median(
        reports, ["ndc"], "per_prescription", "drug_median", census=ndcs
    )
    return with_median.filter(col("per_prescription") > factor * col("drug_median"))


def drug_code_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw NDC in the reports to its padded and legacy join keys."""
    raw_ndc = col("ndc")
    segments = drug_codes.get_segment_columns()
    padded_ndc = drug_codes.ndc_from_code(raw_ndc)
    segment_ndc = drug_codes.ndc_from_segments(segments)
    return (
        load(spark, data_dir, "utilization")
        .groupBy(*segments, raw_ndc)
        .agg(count("*").alias("reports"))
        .withColumns(
            {
                "padded_ndc": padded_ndc,
                "segment_ndc": segment_ndc,
                "agree": (padded_ndc == segment_ndc).eqNullSafe(True),
                "stripped_ndc": drug_codes.ndc_from_code(raw_ndc, LEGACY),
                "stripped_segments": drug_codes.ndc_from_segments(segments, LEGACY),
                "hyphen_segments": drug_codes.ndc_from_segments(
                    segments, LEGACY_HYPHENS
                ),
            }
        )
    )


def legacy_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-opioids that the legacy join key misses, and other drugs that it wrongly matches."""

    def load_nonopioid_keys(key_rule: str, key_col: str) -> DataFrame:
        catalog = load_catalog(spark, data_dir, [NONOPIOID], key_rule)
        return catalog.select(
            col("ndc").alias(key_col), lit(True).alias(key_rule)
        ).distinct()

    legacy_key = drug_codes.ndc_from_segments(drug_codes.split_ndc(col("ndc")), LEGACY)
    matches_padded = col(drug_codes.PADDED).isNotNull()
    matches_legacy = col(LEGACY).isNotNull()
    outcome = when(matches_padded, "missed").otherwise("extra")
    return (
        load_clean_reports(spark, data_dir)
        .groupBy(col("segment_ndc").alias("ndc"))
        .agg(count("*").alias("reports"), F.sum("units").alias("units"))
        .withColumn("legacy_key", legacy_key)
        .join(load_nonopioid_keys(drug_codes.PADDED, "ndc"), "ndc", "left")
        .join(load_nonopioid_keys(LEGACY, "legacy_key"), "legacy_key", "left")
        .filter(matches_padded != matches_legacy)
        .select("ndc", "legacy_key", outcome.alias("outcome"), "reports", "units")
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which drugs are unclassified, listed in both classes, or never reimbursed."""
    classes = collect_set("drug_class")
    listed_as = when(size(classes) > 1, "both").otherwise(classes[0])
    catalog_drugs = (
        load_catalog(spark, data_dir).groupBy("ndc").agg(listed_as.alias("listed_as"))
    )
    reimbursed_drugs = (
        load_clean_reports(spark, data_dir)
        .dropna(subset="ndc")
        .groupBy("ndc")
        .agg(
            count("*").alias("reports"),
            F.sum("units").alias("units"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    all_drugs = catalog_drugs.join(reimbursed_drugs, "ndc", "full")
    return all_drugs.fillna({"listed_as": "none", "reports": 0, "units": 0.0})
