"""Linear trend regression jobs for drug class means and individual drugs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from rxtrends.arguments import InvalidArgument
from rxtrends.domain import (
    CLASS_GROUP_KEYS,
    DRUG_CLASSES,
    FIRST_YEAR,
    LAST_FULL_YEAR,
    LAST_YEAR,
    NATIONAL,
    STATE,
)
from rxtrends.operators import regression
from rxtrends.operators.catalogs import DRUG_KEY
from rxtrends.operators.frames import union_sources
from rxtrends.operators.series import (
    compute_mean_series,
    pack_observed_years,
    slice_years,
    compute_yearly_mean,
)
from rxtrends.plans.inputs import load_series
from rxtrends.sources.delimited import scan_year_columns

# The study fits two periods: the long run, and the years of steepest growth in utilization.
LONG_RUN_START = 1997
RECENT_START = 2007
FIT_STARTS = (LONG_RUN_START, RECENT_START)
SIGNIFICANCE = 0.05


def yearly_mean_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean national units per drug for each class and complete year."""
    series = slice_years(
        load_series(spark, data_dir, NATIONAL), FIRST_YEAR, LAST_FULL_YEAR
    )
    return compute_yearly_mean(series, CLASS_GROUP_KEYS)


def mean_trend_regression(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = DRUG_CLASSES,
    first_years: Sequence[int] = FIT_STARTS,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Test each class's mean utilization for a significant trend since each of ``first_years``."""
    series = load_series(spark, data_dir, NATIONAL, classes)
    return regression.trend_inference(
        compute_class_means(series, first_years, last_year)
    )


def mean_trend_predictions(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = DRUG_CLASSES,
    first_years: Sequence[int] = FIT_STARTS,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Return the fitted values and residuals of each class's mean utilization trend."""
    series = load_series(spark, data_dir, NATIONAL, classes)
    predictions = regression.predict_trend(
        compute_class_means(series, first_years, last_year)
    )
    return predictions.withColumnRenamed("units", "mean_units").drop("slope")


def mean_trend_diagnostics(
    spark: SparkSession,
    data_dir: str,
    classes: Sequence[str] = DRUG_CLASSES,
    first_years: Sequence[int] = FIT_STARTS,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Check the residuals of the class mean trends for normality and serial correlation."""
    series = load_series(spark, data_dir, NATIONAL, classes)
    return regression.trend_diagnostics(
        compute_class_means(series, first_years, last_year)
    )


def state_mean_trend_fits(
    spark: SparkSession,
    data_dir: str,
    first_year: int = LONG_RUN_START,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Fit the mean utilization trend per class and state, with fitted values and residuals."""
    means = compute_mean_series(
        load_series(spark, data_dir, STATE), ["drug_class", "state"]
    )
    predictions = regression.predict_trend(
        _slice_fit_years(means, first_year, last_year)
    )
    return predictions.withColumnRenamed("units", "mean_units").select(
        "drug_class",
        "state",
        "year",
        "drugs",
        "mean_units",
        "slope",
        "fitted",
        "residual",
    )


def drug_state_trend_fits(
    spark: SparkSession,
    data_dir: str,
    first_year: int = LONG_RUN_START,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Fit a linear trend for each drug and state."""
    series = _slice_fit_years(
        load_series(spark, data_dir, STATE), first_year, last_year
    )
    return regression.fit_trend(series).drop("n")


def trend_turning_points(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Find the breakpoint year of each drug-state trend, and the slopes before and after it."""
    series = _slice_fit_years(
        load_series(spark, data_dir, STATE), first_year, last_year
    )
    return regression.find_turning_points(series)


def drug_trend_diagnostics(
    spark: SparkSession,
    data_dir: str,
    first_year: int = LONG_RUN_START,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Compute residual diagnostics for each drug-state trend to identify poor linear fits."""
    series = _slice_fit_years(
        load_series(spark, data_dir, STATE), first_year, last_year
    )
    return regression.trend_diagnostics(series).drop(
        "omnibus", "omnibus_p", "condition_number"
    )


def drug_trend_significance(
    spark: SparkSession,
    data_dir: str,
    first_year: int = RECENT_START,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Test whether each drug's national utilization rose or fell significantly."""
    series = _slice_fit_years(
        load_series(spark, data_dir, NATIONAL), first_year, last_year
    )
    slope_sign = when(col("slope") > 0, "rising").otherwise("falling")
    direction = when(col("slope_p") < SIGNIFICANCE, slope_sign).otherwise("none")
    stat_columns = [f"slope_{stat}" for stat in ("se", "t", "p", "low", "high")]
    return regression.trend_inference(series).select(
        *DRUG_KEY, "slope", *stat_columns, direction.alias("direction")
    )


def trend_forecast_backtest(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Backtest rolling trend forecasts against a naive previous-year baseline."""
    series = slice_years(
        load_series(spark, data_dir, STATE), FIRST_YEAR, LAST_FULL_YEAR
    )
    mae_exprs = (
        avg(F.abs(col(f"{method}_forecast") - col("actual"))).alias(f"{method}_error")
        for method in ("trend", "naive")
    )
    forecasts = regression.rolling_forecasts(series, window)
    return forecasts.groupBy("drug_class", "target_year").agg(
        count("*").alias("series"), *mae_exprs
    )


def year_table_regression(
    spark: SparkSession,
    table_path: str,
    first_years: Sequence[int] = FIT_STARTS,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Test the trend of the yearly means in a CSV table with a header and one column per year."""
    unpivoted = scan_year_columns(spark, table_path, keys=[])
    means = unpivoted.groupBy("year").agg(avg("units").alias("units")).dropna()
    series = pack_observed_years(means.withColumn("table", lit(table_path)), ["table"])
    return regression.trend_inference(expand_fit_ranges(series, first_years, last_year))


def compute_class_means(
    national_series: DataFrame,
    first_years: Sequence[int] = FIT_STARTS,
    last_year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Compute each class's mean series, with one row per class and ``first_year``."""
    return expand_fit_ranges(
        compute_mean_series(national_series, CLASS_GROUP_KEYS).drop("drugs"),
        first_years,
        last_year,
    )


def expand_fit_ranges(
    series: DataFrame, first_years: Sequence[int], last_year: int
) -> DataFrame:
    """Slice each series once per ``first_year``, limited to the years it covers."""
    slices = (
        _slice_fit_years(series, first_year, last_year).withColumn(
            "first_year", lit(first_year)
        )
        for first_year in first_years
    )
    return union_sources(*slices)


def _slice_fit_years(series: DataFrame, first_year: int, last_year: int) -> DataFrame:
    if not FIRST_YEAR <= first_year < last_year <= LAST_YEAR:
        raise InvalidArgument(
            f"a line needs two or more of the years {FIRST_YEAR} to {LAST_YEAR}"
        )
    return slice_years(series, first_year, last_year)
