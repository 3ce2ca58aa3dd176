"""Price-volume decomposition of year-over-year changes in spending."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rxtrends.functions.measures import sum_or_zero
from rxtrends.operators.frames import explode_variants


def sum_with_previous_year(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``units`` and ``cost`` by key and year, adding ``previous_units`` and ``previous_cost``.

    Each report is also emitted as a prior-year row for the following year, so a single aggregation
    replaces a self-join.
    """
    is_current = col("is_current")
    exploded = explode_variants(
        reports.select(*keys, "year", "units", "cost"),
        {"year": col("year"), "is_current": lit(True)},
        {"year": col("year") + 1, "is_current": lit(False)},
    )
    agg_exprs = (
        F.sum(when(condition, col(measure))).alias(prefix + measure)
        for prefix, condition in (("", is_current), ("previous_", ~is_current))
        for measure in ("units", "cost")
    )
    return exploded.groupBy(*keys, "year").agg(*agg_exprs)


def decompose_cost_change(drug_years: DataFrame, by: Sequence[str]) -> DataFrame:
    """Decompose each group's cost change into volume, price, drug entry and drug exit effects.

    The volume effect uses the previous year's price, and the price effect uses the current year's
    volume.
    """
    units, cost = col("units"), col("cost")
    previous_units = col("previous_units")
    previous_cost = col("previous_cost")
    previous_price = previous_cost / previous_units
    components = {
        "spending": cost,
        "previous_spending": previous_cost,
        "volume_effect": (units - previous_units) * previous_price,
        "price_effect": (cost / units - previous_price) * units,
        "entering": when(previous_cost.isNull(), cost),
        "leaving": when(cost.isNull(), previous_cost),
    }
    return drug_years.groupBy(*by).agg(
        *(sum_or_zero(expr).alias(name) for name, expr in components.items())
    )
