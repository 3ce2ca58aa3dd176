"""Jobs that compare utilization across states and relative to state population."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from rxtrends.arguments import InvalidArgument, check_positive_int, check_year_range
from rxtrends.domain import FIRST_YEAR, LAST_YEAR, OPIOID
from rxtrends.functions.measures import share, sum_or_zero
from rxtrends.operators.catalogs import build_catalog_keys, get_mme_per_unit
from rxtrends.operators.cleaning import filter_raw_by_year, parse_reports
from rxtrends.operators.series import slice_years
from rxtrends.operators.states import (
    align_states,
    add_growth_ratio,
    add_state_captions,
    sort_states,
)
from rxtrends.operators.totals import state_totals
from rxtrends.plans.inputs import load_annual_totals, load_catalog, load_clean_reports
from rxtrends.session import checkpoint
from rxtrends.sources.data_folder import load, load_population
from rxtrends.sources.report_files import parse_by_header

# The two years that the study compares.
BASE_YEAR = 2000
END_YEAR = 2015

_STATE_YEAR = ["state", "year"]


def state_totals_captioned(
    spark: SparkSession, data_dir: str, year: int = END_YEAR
) -> DataFrame:
    """Sum units across all drugs per state for one year, sorted and captioned for a map."""
    check_positive_int("year", year)
    totals = _compute_raw_state_totals(load(spark, data_dir, "utilization"), year)
    return add_state_captions(sort_states(totals))


def state_growth_ratio(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Compute each state's ratio of change in units to change in population between two years."""
    totals_for_year = partial(
        _compute_raw_state_totals, load(spark, data_dir, "utilization")
    )
    return _compute_state_growth(
        totals_for_year, load_population(spark, data_dir), base_year, end_year
    )


def delivered_state_growth(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    end_year: int = END_YEAR,
) -> DataFrame:
    """Compute state growth ratios from raw report files, resolving columns by header name."""
    reports = parse_by_header(load(spark, data_dir, "utilization_lines")).accepted
    filtered_reports = checkpoint(reports.filter(col("year").isin(base_year, end_year)))
    totals_for_year = partial(state_totals, filtered_reports)
    return _compute_state_growth(
        totals_for_year, load_population(spark, data_dir), base_year, end_year
    )


def opioid_use_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opioid units by state and year, as a share of all units and per 1,000 residents."""
    opioid_keys = build_catalog_keys(load_catalog(spark, data_dir, [OPIOID]))
    opioid_units = col("opioid_units")
    return (
        slice_years(load_clean_reports(spark, data_dir), FIRST_YEAR, LAST_YEAR)
        .groupBy("ndc", *_STATE_YEAR)
        .agg(F.sum("units").alias("units"))
        .join(opioid_keys, "ndc", "left")
        .groupBy(*_STATE_YEAR)
        .agg(
            F.sum("units").alias("all_units"),
            sum_or_zero(when(col("entries") > 0, col("units"))).alias("opioid_units"),
        )
        .withColumn("opioid_share", share(opioid_units, col("all_units")))
        .join(load_population(spark, data_dir), _STATE_YEAR, "left")
        .withColumn("units_per_thousand", try_divide(1000 * opioid_units, "population"))
    )


def morphine_equivalents_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-capita morphine milligram equivalents (MME) by state and year."""
    units = col("units")
    mme_per_unit = col("dose")
    return (
        load_annual_totals(spark, data_dir, [OPIOID])
        .join(get_mme_per_unit(load(spark, data_dir, "opioid_catalog")), "ndc", "left")
        .groupBy(*_STATE_YEAR)
        .agg(
            sum_or_zero(units * mme_per_unit).alias("mme"),
            sum_or_zero(when(mme_per_unit.isNull(), units)).alias("unrated_units"),
        )
        .join(load_population(spark, data_dir), _STATE_YEAR, "left")
        .withColumn("mme_per_resident", try_divide("mme", "population"))
        .drop("population")
    )


def _compute_raw_state_totals(raw: DataFrame, year: int) -> DataFrame:
    return state_totals(parse_reports(filter_raw_by_year(raw, year)), year)


def _compute_state_growth(
    totals_for_year: Callable[[int], DataFrame],
    population: DataFrame,
    base_year: int,
    end_year: int,
) -> DataFrame:
    check_year_range(base_year, end_year)
    if base_year == end_year:
        raise InvalidArgument("growth needs two different years")
    base_totals = totals_for_year(base_year)
    end_totals = totals_for_year(end_year)
    aligned = align_states(base_totals, end_totals, population, base_year, end_year)
    column_renames = {
        "units_base": f"units_{base_year}",
        "units_end": f"units_{end_year}",
    }
    return add_growth_ratio(aligned).withColumnsRenamed(column_renames)
