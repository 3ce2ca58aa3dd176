"""Imputation of the units missing from suppressed reports.

A report is suppressed when it has 1 to 10 prescriptions. A few still disclose their measures. For
the rest, units are imputed as the mean prescription count of those few times the drug's mean units
per prescription, falling back to the class mean if the drug has no unsuppressed report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
)

from rxtrends.functions.measures import share, sum_or_zero
from rxtrends.functions.text import to_number
from rxtrends.operators.catalogs import DRUG_KEY, aggregate_catalog_matches
from rxtrends.operators.frames import compute_once
from rxtrends.session import checkpoint

MIN_SUPPRESSED_PRESCRIPTIONS = 1
MAX_SUPPRESSED_PRESCRIPTIONS = 10


def estimate_hidden_units(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the suppressed units per class, state and year.

    ``reports`` must be repaired and keyed by class, with the measures still as strings.
    ``low_units`` and ``high_units`` assume the minimum and maximum prescription count for every
    imputed report. ``hidden_share`` is the estimate's share of reported plus estimated units.
    """
    cells = checkpoint(aggregate_catalog_matches(reports, catalog, _cells))
    units_per_rx = try_divide(F.sum("sized_units"), F.sum("sized_prescriptions"))
    avg_rx_count = try_divide(F.sum("shown_prescriptions"), F.sum("shown_reports"))
    midpoint = lit((MIN_SUPPRESSED_PRESCRIPTIONS + MAX_SUPPRESSED_PRESCRIPTIONS) / 2)
    drug_stats = cells.groupBy(*DRUG_KEY).agg(units_per_rx.alias("drug_size"))
    class_stats = cells.groupBy("drug_class").agg(
        units_per_rx.alias("class_size"),
        coalesce(avg_rx_count, midpoint).alias("usual_prescriptions"),
    )

    def sum_suppressed_units(prescriptions: Column | int) -> Column:
        imputed = (
            col("hidden_reports") * prescriptions * coalesce("drug_size", "class_size")
        )
        return sum_or_zero(col("shown_units")) + sum_or_zero(imputed)

    estimated = col("estimated_units")
    return (
        cells.join(drug_stats, list(DRUG_KEY))
        .join(broadcast(class_stats), "drug_class")
        .groupBy("drug_class", "state", "year")
        .agg(
            sum_or_zero(col("reported_units")).alias("reported_units"),
            F.sum("suppressed_reports").alias("suppressed_reports"),
            sum_suppressed_units(col("usual_prescriptions")).alias("estimated_units"),
            sum_suppressed_units(MIN_SUPPRESSED_PRESCRIPTIONS).alias("low_units"),
            sum_suppressed_units(MAX_SUPPRESSED_PRESCRIPTIONS).alias("high_units"),
        )
        .withColumn("hidden_share", share(estimated, estimated + col("reported_units")))
    )


def _cells(reports: DataFrame) -> DataFrame:
    """Aggregate unsuppressed and suppressed report measures by drug, state and year."""
    units = col("units")
    prescriptions = col("prescriptions")
    is_suppressed = col("suppression_used").eqNullSafe("true")
    has_rx_size = ~is_suppressed & (units > 0) & (prescriptions > 0)
    is_disclosed = is_suppressed & prescriptions.between(
        MIN_SUPPRESSED_PRESCRIPTIONS, MAX_SUPPRESSED_PRESCRIPTIONS
    )
    return (
        compute_once(
            reports, units=to_number(units), prescriptions=to_number(prescriptions)
        )
        .groupBy(*DRUG_KEY, "state", "year")
        .agg(
            F.sum(when(~is_suppressed, units)).alias("reported_units"),
            F.sum(when(has_rx_size, units)).alias("sized_units"),
            F.sum(when(has_rx_size, prescriptions)).alias("sized_prescriptions"),
            count_if(is_suppressed).alias("suppressed_reports"),
            count_if(is_suppressed & units.isNull()).alias("hidden_reports"),
            F.sum(when(is_suppressed, units)).alias("shown_units"),
            F.sum(when(is_disclosed, prescriptions)).alias("shown_prescriptions"),
            count_if(is_disclosed).alias("shown_reports"),
        )
    )
