"""Operators on dense yearly time series.

A series is a row with a ``start_year`` and a ``units`` array holding one value per year from that
year on. All other columns form its key. Years without reports are zero-filled, and those zeros
count in means, fits and correlations. The long format has one row per key and ``year`` instead.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rxtrends.arguments import InvalidArgument, check_year_range
from rxtrends.domain import FIRST_YEAR, LAST_YEAR, NATIONAL, EPSILON
from rxtrends.functions.arrays import array_sum, fill_gaps, let
from rxtrends.operators.frames import compute_once, columns_except


def get_series_keys(series: DataFrame) -> list[str]:
    return columns_except(series, "start_year", "units")


def pack_series(
    long_df: DataFrame,
    keys: Sequence[str],
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Sum ``units`` by key and year into series that cover the same year range.

    Years outside the range are ignored, but their keys still get a series of zeros. Using one sum
    per year instead of a collected list keeps memory per key constant regardless of its row count.
    """
    check_year_range(first_year, last_year)
    yearly_sums_sql = ", ".join(
        f"coalesce(sum(units) FILTER (WHERE year = {year}), 0D)"
        for year in range(first_year, last_year + 1)
    )
    return long_df.groupBy(*keys).agg(
        lit(first_year).alias("start_year"),
        expr(f"array({yearly_sums_sql})").alias("units"),
    )


def pack_observed_years(
    long_df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pack state or national yearly totals into series spanning their group's observed years."""
    entry = struct(col("year").alias("position"), col("units").alias("value"))
    group_window = Window.partitionBy(*by)
    return (
        long_df.groupBy(*by, *keys)
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            F.min(F.min("year")).over(group_window).alias("start_year"),
            F.max(F.max("year")).over(group_window).alias("end_year"),
        )
        .withColumn(
            "units", fill_gaps(col("entries"), col("start_year"), col("end_year"))
        )
        .select(*by, *keys, "start_year", "units")
    )


def unpivot_series(series: DataFrame, value_col: str = "units") -> DataFrame:
    """Convert series to long format, with the values in ``value_col``."""
    keys = get_series_keys(series)
    exploded = series.select(
        *keys, "start_year", posexplode("units").alias("offset", value_col)
    )
    return exploded.select(
        *keys, (col("start_year") + col("offset")).alias("year"), value_col
    )


def find_year_columns(wide_df: DataFrame) -> dict[int, str]:
    """Map each year to its column name, such as ``2015`` or ``y2015``, in year order."""
    cols_by_year = {
        int(name[-4:]): name
        for name in wide_df.columns
        if re.fullmatch("y?[0-9]{4}", name)
    }
    if not cols_by_year:
        raise InvalidArgument(
            f"no column among {', '.join(wide_df.columns)} is named by a year"
        )
    return dict(sorted(cols_by_year.items()))


def unpivot_year_columns(
    wide_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot a table with one column per year to long format, keeping null values."""
    year_cols = [
        col(name).alias(str(year)) for year, name in find_year_columns(wide_df).items()
    ]
    long_df = wide_df.unpivot(
        [col(key).alias(key) for key in keys], year_cols, "year", value_col
    )
    return long_df.withColumn("year", col("year").cast("int"))


def pivot_year_columns(
    series: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Pivot series to one column per year, with nulls for years outside a series' range."""
    years = range(first_year, last_year + 1)
    year_cols = [expr(f"get(units, {year} - start_year) AS `{year}`") for year in years]
    return series.select(*get_series_keys(series), *year_cols)


def slice_years(rows: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Restrict series or long-format rows to a year range.

    Series entirely outside the range are dropped, and shorter ones are not padded.
    """
    check_year_range(first_year, last_year)
    if "start_year" not in rows.columns:
        return rows.filter(col("year").between(first_year, last_year))
    start = greatest("start_year", lit(first_year))
    end = least(col("start_year") + size("units") - 1, lit(last_year))
    units = F.slice(
        "units", start - col("start_year") + 1, greatest(end - start + 1, lit(0))
    )
    return rows.filter(start <= end).withColumns({"start_year": start, "units": units})


def add_series_total(series: DataFrame) -> DataFrame:
    """Add ``total``, the sum over all years."""
    return compute_once(series, total=array_sum(col("units")))


def normalize(series: DataFrame) -> DataFrame:
    """Convert values to percentages of the series total, or to nulls if the total is zero."""
    divisor = let(
        array_sum(col("units")), lambda total: when(F.abs(total) > EPSILON, total)
    )
    percentages = let(
        divisor, lambda total: transform("units", lambda value: value / total * 100)
    )
    return compute_once(series, units=percentages)


def summarize_life_cycle(series: DataFrame) -> DataFrame:
    """Return each series' total, active year count, first and last active year, and peak year."""
    start = col("start_year")
    peak = array_max("units")
    peak_year = start + array_position("units", peak).cast("int") - 1
    active_years = array_compact(
        transform("units", lambda x, i: when(x > 0, start + i))
    )
    return compute_once(
        series, total=array_sum(col("units")), in_use=active_years
    ).select(
        *get_series_keys(series),
        "total",
        size("in_use").alias("active_years"),
        array_min("in_use").alias("first_year"),
        array_max("in_use").alias("last_year"),
        when(peak > 0, peak_year).alias("peak_year"),
    )


def sum_series(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum series by group and year, even if their year ranges differ.

    ``lines`` is the number of series that cover each year.
    """
    return (
        unpivot_series(series)
        .groupBy(*by, "year")
        .agg(F.sum("units").alias("units"), count("*").alias("lines"))
    )


def sum_by_state(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum units across all drugs by state and year."""
    return sum_series(series, [*by, "state"])


def sum_national(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum all national series by year, with ``label`` set to ``national``."""
    return sum_series(series.withColumn("label", lit(NATIONAL)), [*by, "label"])


def compute_yearly_mean(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean units per drug for each year, with the drug count as ``drugs``."""
    return sum_series(series, by).select(
        *by,
        "year",
        col("lines").alias("drugs"),
        (col("units") / col("lines")).alias("mean_units"),
    )


def compute_mean_series(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's mean series over the study period, with the drug count as ``drugs``."""
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    yearly_means_sql = ", ".join(
        f"avg(get(units, {year} - start_year))" for year in years
    )
    return series.groupBy(*by).agg(
        count("*").alias("drugs"),
        lit(FIRST_YEAR).alias("start_year"),
        expr(f"array({yearly_means_sql})").alias("units"),
    )
