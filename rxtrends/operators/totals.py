"""Aggregations of reimbursed units, from individual reports to yearly and quarterly series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from rxtrends.arguments import check_choice
from rxtrends.domain import FIRST_YEAR, GRAIN_KEYS, LAST_YEAR, NATIONAL, STATE
from rxtrends.functions.arrays import fill_gaps
from rxtrends.functions.text import to_number
from rxtrends.operators import cleaning
from rxtrends.operators.catalogs import DRUG_KEY, aggregate_catalog_matches
from rxtrends.operators.frames import compute_once, union_sources
from rxtrends.operators.series import pack_series, slice_years


def aggregate_listed_drugs(
    reports: DataFrame, catalog: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum units and count reports per class, catalog drug and ``by`` columns.

    ``reports`` must be keyed by class and may be a batch or streaming DataFrame.
    """
    measures = F.sum("units").alias("units"), count("*").alias("reports")
    return aggregate_catalog_matches(
        reports, catalog, lambda df: df.groupBy(*DRUG_KEY, *by).agg(*measures)
    )


def annual_totals(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return drug totals per state and year, from which national and state series are built."""
    return aggregate_listed_drugs(reports, catalog, ["state", "year"])


def national_trend(
    annual: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Build one series per class and drug, summed across states."""
    return pack_series(annual, DRUG_KEY, first_year, last_year)


def state_trend(
    annual: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Build one series per class, drug and state in which the drug was reported."""
    return pack_series(annual, [*DRUG_KEY, "state"], first_year, last_year)


TREND_BUILDERS_BY_GRAIN = {NATIONAL: national_trend, STATE: state_trend}


def build_trend(reports: DataFrame, catalog: DataFrame, grain: str) -> DataFrame:
    """Build series for all catalog drugs directly from class-keyed reports, in one shuffle."""
    check_choice("grain", grain, GRAIN_KEYS)
    return aggregate_catalog_matches(reports, catalog, TREND_BUILDERS_BY_GRAIN[grain])


def compute_yearly_totals(raw_reports: DataFrame) -> DataFrame:
    """Sum units per year over all raw reports flagged as unsuppressed, with or without a state.

    ``units_unrepaired`` is the same sum without repairing the swapped columns, which loses nearly
    all reports from the affected years. A sum over no reports is null.
    """
    unsuppressed_units = when(
        col("suppression_used") == "false", to_number(col("units"))
    )
    return (
        raw_reports.withColumn("unrepaired", unsuppressed_units)
        .transform(cleaning.repair_swapped_columns)
        .transform(cleaning.keep_valid_years)
        .groupBy("year")
        .agg(
            F.sum(unsuppressed_units).alias("units"),
            F.sum("unrepaired").alias("units_unrepaired"),
        )
        .dropna("all", subset=["units", "units_unrepaired"])
    )


def state_totals(reports: DataFrame, year: int) -> DataFrame:
    """Sum units per state over one year's typed reports that are flagged as unsuppressed."""
    return (
        reports.filter((col("year") == year) & col("units").isNotNull())
        .transform(cleaning.keep_unsuppressed)
        .transform(cleaning.drop_placeholder_state)
        .transform(cleaning.select_state_units)
        .groupBy("state")
        .agg(F.sum("units").alias("units"))
    )


def roll_up(annual: DataFrame) -> DataFrame:
    """Roll up annual totals to the ``drug_state``, ``drug``, ``state`` and ``class`` levels.

    Each level is aggregated from the nearest level with one row per drug in each group. This gives
    exact drug counts without the distinct count over four copies of the data that a cube would need.
    """
    base_keys = ["drug_class", "year"]
    total_units = F.sum("units").alias("units")
    single_drug_count = lit(1).cast("long").alias("drugs")
    drug_count = count("*").alias("drugs")
    drug_totals = annual.groupBy(*base_keys, "ndc").agg(total_units, single_drug_count)
    levels = {
        "drug_state": annual.select(
            *base_keys, "ndc", "state", "units", single_drug_count
        ),
        "drug": drug_totals,
        "state": annual.groupBy(*base_keys, "state").agg(total_units, drug_count),
        "class": drug_totals.groupBy(*base_keys).agg(total_units, drug_count),
    }
    combined = union_sources(
        *(df.withColumn("level", lit(level)) for level, df in levels.items()), fill=True
    )
    return combined.select(*base_keys, "level", "ndc", "state", "units", "drugs")


def build_quarterly_trend(
    totals: DataFrame,
    keys: Sequence[str],
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Fill gaps in each key's quarterly totals and add a rolling sum and year-over-year change.

    ``moving_total`` covers the current and previous three quarters; ``yearly_change`` is the
    difference from the same quarter a year earlier. Each is null if it needs a quarter before
    ``first_year``.
    """
    position = (col("year") - first_year) * 4 + col("quarter") - 1
    entry = struct(position.alias("position"), col("units").alias("value"))
    last_position = lit((last_year - first_year) * 4 + 3)
    index = col("index")
    lagged_units = [get("quarters", index - lag) for lag in range(5)]
    return (
        slice_years(totals, first_year, last_year)
        .groupBy(*keys)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .transform(
            compute_once, quarters=fill_gaps(col("entries"), lit(0), last_position)
        )
        .select(*keys, "quarters", posexplode("quarters").alias("index", "units"))
        .select(
            *keys,
            (first_year + floor(index / 4)).cast("int").alias("year"),
            (index % 4 + 1).alias("quarter"),
            "units",
            (
                lagged_units[3] + lagged_units[2] + lagged_units[1] + lagged_units[0]
            ).alias("moving_total"),
            (lagged_units[0] - lagged_units[4]).alias("yearly_change"),
        )
    )
