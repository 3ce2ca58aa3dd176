"""Repairing, filtering and casting raw reports, whose columns are all read as strings."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rxtrends.domain import PLACEHOLDER_STATE, SWAPPED_YEARS
from rxtrends.functions.drug_codes import (
    ndc_from_code,
    ndc_from_segments,
    get_segment_columns,
)
from rxtrends.functions.text import is_number, is_year, to_number, to_quarter

KEPT = "kept"


def repair_swapped_columns(
    reports: DataFrame, years: Collection[int] = SWAPPED_YEARS
) -> DataFrame:
    """Swap the suppression flag and units back for the years whose files have them reversed.

    Apply this exactly once to reports read by column position, and never to those read by header.
    """
    flag, units = _repair_flag_and_units(years)
    return reports.withColumns({"suppression_used": flag, "units": units})


def keep_valid_years(reports: DataFrame) -> DataFrame:
    """Keep reports with a four-digit year, and cast it to an integer."""
    return reports.filter(is_year(col("year"))).withColumn(
        "year", col("year").try_cast("int")
    )


def drop_suppressed(reports: DataFrame) -> DataFrame:
    """Drop reports flagged exactly ``true``. Reports with a null or malformed flag are kept."""
    return reports.filter(~col("suppression_used").eqNullSafe("true"))


def keep_unsuppressed(reports: DataFrame) -> DataFrame:
    """Keep only reports flagged exactly ``false``; stricter than :func:`drop_suppressed`."""
    return reports.filter(col("suppression_used") == "false")


def drop_placeholder_state(
    reports: DataFrame, code: str = PLACEHOLDER_STATE
) -> DataFrame:
    """Drop reports whose state is the placeholder code or null."""
    return reports.filter(col("state") != code)


def keep_numeric_units(reports: DataFrame) -> DataFrame:
    """Keep reports with numeric units, including zero and negatives, and cast them to double."""
    units = col("units")
    return reports.filter(is_number(units)).withColumn(
        "units", units.try_cast("double")
    )


def select_state_units(reports: DataFrame) -> DataFrame:
    """Select the columns needed for the state comparisons."""
    return reports.select("state", "units", "ndc")


def filter_raw_by_year(raw_df: DataFrame, year: int) -> DataFrame:
    """Filter on the year before casting it, so that the predicate is pushed down to the scan."""
    return raw_df.filter(col("year") == f"{year:04d}")


def parse_reports(raw_df: DataFrame) -> DataFrame:
    """Repair raw reports, keep those with a valid year and units, and cast both columns."""
    return keep_numeric_units(keep_valid_years(repair_swapped_columns(raw_df)))


def get_usable_reports(raw_df: DataFrame) -> DataFrame:
    """Return the parsed reports that count towards trends. Drug codes are not normalized."""
    return drop_placeholder_state(drop_suppressed(parse_reports(raw_df)))


def filter_usable_parsed_reports(parsed_df: DataFrame) -> DataFrame:
    """Like :func:`get_usable_reports`, for reports already repaired and cast by a file reader."""
    return drop_placeholder_state(drop_suppressed(parsed_df)).filter(
        col("units").isNotNull()
    )


def clean_reports(raw_df: DataFrame) -> DataFrame:
    """Return usable reports with typed measures and full NDCs; malformed values become null."""
    return get_usable_reports(raw_df).select(
        "utilization_type",
        "state",
        ndc_from_code(col("ndc")).alias("ndc"),
        ndc_from_segments(get_segment_columns()).alias("segment_ndc"),
        "year",
        to_quarter(col("quarter")).alias("quarter"),
        "units",
        to_number(col("prescriptions")).alias("prescriptions"),
        to_number(col("total_amount")).alias("total_amount"),
    )


def with_cleaning_outcome(raw_df: DataFrame) -> DataFrame:
    """Add ``outcome`` to otherwise unchanged reports: ``kept``, or the first rejection reason."""
    flag, units = _repair_flag_and_units(SWAPPED_YEARS)
    outcome = (
        when(~is_year(col("year")).eqNullSafe(True), "bad_year")
        .when(flag == "true", "suppressed")
        .when(col("state").isNull() | (col("state") == PLACEHOLDER_STATE), "no_state")
        .when(is_number(units), KEPT)
        .otherwise("bad_units")
    )
    return raw_df.withColumn("outcome", outcome)


def _repair_flag_and_units(years: Collection[int]) -> tuple[Column, Column]:
    is_swapped = col("year").isin([str(year) for year in years])
    flag = col("suppression_used")
    units = col("units")
    return when(is_swapped, units).otherwise(flag), when(is_swapped, flag).otherwise(
        units
    )
