"""Utilization by rollup level, substance, labeler and quarter, plus sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from rxtrends.arguments import check_positive_int
from rxtrends.domain import FIRST_YEAR, LAST_YEAR, NATIONAL, EPSILON, TOP_K
from rxtrends.functions.drug_codes import split_ndc
from rxtrends.functions.measures import share
from rxtrends.functions.text import to_number, to_quarter
from rxtrends.operators.catalogs import (
    DRUG_KEY,
    aggregate_catalog_matches,
    filter_by_catalog,
)
from rxtrends.operators.frames import compute_once
from rxtrends.operators.ranking import top_k_with_previous_rank
from rxtrends.operators.series import slice_years, unpivot_series
from rxtrends.operators.spending import sum_with_previous_year, decompose_cost_change
from rxtrends.operators.totals import (
    build_trend,
    aggregate_listed_drugs,
    build_quarterly_trend,
    roll_up,
)
from rxtrends.plans.inputs import (
    load_annual_totals,
    load_class_reports,
    load_clean_reports,
)

# The theta sketch retains the 2^12 smallest hashes. It is exact up to that many distinct drugs, has
# a 1.6% standard error above that, and is insensitive to row order and duplicates.
_DISTINCT_SKETCH_BITS = 12
# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_CLASS_STATE_YEAR = ["drug_class", "state", "year"]


def class_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly class totals by drug and state, by drug, by state and overall."""
    return roll_up(load_annual_totals(spark, data_dir))


def spending_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly spending changes per class and state into volume, price, entry and exit.

    Only reports with positive units and a positive amount are included, as others have no price.
    """
    reports, catalog = load_class_reports(spark, data_dir)
    reports = slice_years(reports, FIRST_YEAR, LAST_YEAR)
    reports_with_cost = compute_once(reports, cost=to_number(col("total_amount")))
    yearly_drug_totals = aggregate_catalog_matches(
        reports_with_cost.filter((col("units") > 0) & (col("cost") > 0)),
        catalog,
        lambda df: sum_with_previous_year(df, [*DRUG_KEY, "state"]),
    )
    return decompose_cost_change(
        slice_years(yearly_drug_totals, FIRST_YEAR + 1, LAST_YEAR), _CLASS_STATE_YEAR
    )


def substance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national yearly units per active substance across all labelers and packages."""
    reports, catalog = load_class_reports(spark, data_dir)
    series = build_trend(reports, catalog, NATIONAL).join(
        catalog.distinct(), list(DRUG_KEY)
    )
    return (
        unpivot_series(series)
        .groupBy("drug_class", "substance", "year")
        .agg(
            F.sum("units").alias("units"),
            count_if(col("units") > EPSILON).alias("active_drugs"),
        )
    )


def top_drugs_per_state_year(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` drugs per class, state and year, with their previous year's rank."""
    check_positive_int("k", k)
    return top_k_with_previous_rank(
        load_annual_totals(spark, data_dir), ["drug_class", "state"], k
    )


def labeler_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labeler's share of units per class, state and year."""
    labeler = split_ndc(col("ndc"))[0].alias("labeler")
    # Labeler codes have five digits, so the window partition size is bounded for any drug count.
    total_units = F.sum("units").over(Window.partitionBy(*_CLASS_STATE_YEAR))
    return (
        load_annual_totals(spark, data_dir)
        .groupBy(*_CLASS_STATE_YEAR, labeler)
        .agg(count("*").alias("drugs"), F.sum("units").alias("units"))
        .withColumn("all_units", total_units)
        .withColumn("share", share(col("units"), col("all_units")))
        .drop("all_units")
    )


def quarterly_drug_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national units per drug and quarter, with moving annual total and year-over-year change."""
    reports, catalog = load_class_reports(spark, data_dir)
    quarterly_reports = reports.withColumn(
        "quarter", to_quarter(col("quarter"))
    ).dropna(subset="quarter")
    return build_quarterly_trend(
        aggregate_listed_drugs(quarterly_reports, catalog, ["year", "quarter"]),
        DRUG_KEY,
    )


def approx_distinct_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reimbursed drugs per state and year, per state, per year and overall.

    One theta sketch is built per state and year, and those are merged for the coarser levels.
    """
    level_names = array(*map(lit, ("state_year", "state", "year", "all")))
    merged_sketch = theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    return (
        load_clean_reports(spark, data_dir)
        .dropna(subset="ndc")
        .groupBy("state", "year")
        .agg(
            count("*").alias("reports"),
            theta_sketch_agg("ndc", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .cube("state", "year")
        .agg(
            level_names[grouping_id()].alias("level"),
            F.sum("reports").alias("reports"),
            theta_sketch_estimate(merged_sketch).alias("drugs"),
        )
        .select("level", "state", "year", "reports", "drugs")
    )


def approx_units_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of units per prescription for each class, state and year."""
    reports, catalog = load_class_reports(spark, data_dir)
    reports = slice_years(reports, FIRST_YEAR, LAST_YEAR).filter(col("units") > 0)
    matched_reports = filter_by_catalog(reports, catalog)
    units_per_prescription = col("units") / col("prescriptions")
    quantiles = percentile_approx(
        units_per_prescription, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        compute_once(matched_reports, prescriptions=to_number(col("prescriptions")))
        .filter(col("prescriptions") > 0)
        .groupBy(*_CLASS_STATE_YEAR)
        .agg(
            count("*").alias("reports"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
