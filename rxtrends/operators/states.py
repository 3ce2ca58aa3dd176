"""State rankings and comparisons of unit growth with population growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, row_number, try_divide, when

from rxtrends.domain import UNIT_DECIMALS

# Hover text template for a state on the map.
_CAPTION = "%s<br>Total Reimbursement Amount: %.3f"


def sort_states(totals: DataFrame) -> DataFrame:
    """Sort per-state totals by ascending units and add the row number as ``position``.

    The unpartitioned window is safe because the number of states does not grow with the input.
    """
    window = Window.orderBy(F.round("units", UNIT_DECIMALS), "state")
    return totals.withColumn("position", row_number().over(window)).orderBy("position")


def add_state_captions(totals: DataFrame) -> DataFrame:
    """Add a ``caption`` with the state and its units."""
    units = F.round("units", UNIT_DECIMALS)
    return totals.withColumn("caption", format_string(_CAPTION, "state", units))


def align_states(
    base_totals: DataFrame,
    end_totals: DataFrame,
    population: DataFrame,
    base_year: int,
    end_year: int,
) -> DataFrame:
    """Return ``units_base``, ``units_end`` and ``population_change`` for each end-year state.

    Values missing from the base year or the long-format population table are null.
    """
    base_population, end_population = (
        F.max(when(col("year") == year, col("population")))
        for year in (base_year, end_year)
    )
    population_change = population.groupBy("state").agg(
        (end_population - base_population).alias("population_change")
    )
    return (
        end_totals.withColumnRenamed("units", "units_end")
        .join(base_totals.withColumnRenamed("units", "units_base"), "state", "left")
        .join(population_change, "state", "left")
        .select("state", "units_base", "units_end", "population_change")
    )


def add_growth_ratio(aligned: DataFrame) -> DataFrame:
    """Add ``ratio``, the change in units per additional resident.

    ``legacy_ratio`` divides only the base year's units by the population change. It is not a
    meaningful metric and exists only to reconcile figures that were published with that formula.
    """
    base_units = col("units_base")
    end_units = col("units_end")
    population_change = col("population_change")
    return aligned.withColumns(
        {
            "ratio": try_divide(end_units - base_units, population_change),
            "legacy_ratio": end_units - try_divide(base_units, population_change),
        }
    )
