"""Ordinary least squares (OLS) regression of units on calendar year for each series.

Each series is a single row, so no shuffle is needed regardless of the number of fits.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    get,
    lit,
    ln,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from rxtrends.arguments import InvalidArgument
from rxtrends.functions import statistics
from rxtrends.functions.arrays import array_sum, let
from rxtrends.operators.frames import compute_once
from rxtrends.operators.series import get_series_keys

# A fit that leaves at most this fraction of the variance unexplained is treated as perfect. Its
# residuals are floating-point noise, so all statistics derived from them are null.
PERFECT_FIT_TOLERANCE = 1e-12
CONFIDENCE = 0.95
# Turning points whose fits differ by less than this in r2 are treated as tied.
FIT_TIE_TOLERANCE = 1e-9


def fit_trend(series: DataFrame) -> DataFrame:
    """Return each series' ``n``, ``slope``, ``intercept`` at year 0 and ``r2`` (null if constant)."""
    return _lines(series).select(
        *get_series_keys(series), "n", "slope", "intercept", "r2"
    )


def predict_trend(series: DataFrame) -> DataFrame:
    """Return one row per series and year with ``units``, ``slope``, ``fitted`` and ``residual``."""
    units = get("units", col("offset"))
    return (
        _lines(series)
        .select("*", posexplode("residuals").alias("offset", "residual"))
        .select(
            *get_series_keys(series),
            (col("start_year") + col("offset")).alias("year"),
            units.alias("units"),
            "slope",
            (units - col("residual")).alias("fitted"),
            "residual",
        )
    )


def trend_inference(series: DataFrame) -> DataFrame:
    """Return each fit with its t- and F-tests, 95% confidence intervals, AIC and BIC."""
    n, sxx = col("n"), col("sxx")
    dof = when(n > 2, n - 2)
    variance = col("noise") / dof
    fits = compute_once(
        _lines(series),
        slope_se=sqrt(variance / sxx),
        intercept_se=sqrt(variance * (1 / n + col("mid_year") ** 2 / sxx)),
        log_likelihood=-n / 2 * (ln(2 * math.pi * col("noise") / n) + 1),
        critical=statistics.student_critical(dof, CONFIDENCE),
    )

    def build_coefficient_stats(name: str) -> list[Column]:
        estimate = col(name)
        std_error = col(f"{name}_se")
        t = estimate / std_error
        margin = col("critical") * std_error
        return [
            std_error,
            t.alias(f"{name}_t"),
            statistics.student_p_value(t, dof).alias(f"{name}_p"),
            (estimate - margin).alias(f"{name}_low"),
            (estimate + margin).alias(f"{name}_high"),
        ]

    fit_stats = fits.select(
        *get_series_keys(series),
        "n",
        "slope",
        "intercept",
        "r2",
        (1 - (1 - col("r2")) * (n - 1) / dof).alias("adj_r2"),
        *build_coefficient_stats("slope"),
        *build_coefficient_stats("intercept"),
        "log_likelihood",
    )
    return fit_stats.select(
        *fit_stats.columns[:-1],
        (col("slope_t") ** 2).alias("f_stat"),
        col("slope_p").alias("f_p"),
        "log_likelihood",
        (4 - 2 * col("log_likelihood")).alias("aic"),
        (2 * ln(n) - 2 * col("log_likelihood")).alias("bic"),
    )


def trend_diagnostics(series: DataFrame) -> DataFrame:
    """Return each fit's residual normality and autocorrelation tests, and its condition number."""
    n = col("n")
    sse = col("noise")
    residuals = col("residuals")
    diffs = transform(
        F.slice(residuals, 2, n), lambda value, i: value - get(residuals, i)
    )
    moments = compute_once(
        _lines(series),
        skew=array_sum(residuals, lambda x: x * x * x) / n / (sse / n) ** 1.5,
        kurtosis=array_sum(residuals, lambda x: x * x * x * x) / sse / sse * n,
        durbin_watson=array_sum(diffs, lambda x: x * x) / sse,
    )
    skew, kurtosis = col("skew"), col("kurtosis")
    diagnostics = moments.withColumns(
        {
            "jarque_bera": statistics.jarque_bera(n, skew, kurtosis),
            "omnibus": statistics.omnibus(n, skew, kurtosis),
        }
    )
    return diagnostics.select(
        *get_series_keys(series),
        "skew",
        "kurtosis",
        "durbin_watson",
        "jarque_bera",
        statistics.chi_squared_2_p_value(col("jarque_bera")).alias("jarque_bera_p"),
        "omnibus",
        statistics.chi_squared_2_p_value(col("omnibus")).alias("omnibus_p"),
        _condition_number().alias("condition_number"),
    )


def rolling_forecasts(series: DataFrame, window: int) -> DataFrame:
    """Compute trend and naive (last value) forecasts for each year from the prior ``window`` years.

    The trend forecast is a fixed weighted sum of those years, so no model is fitted.
    """
    if window < 2:
        raise InvalidArgument("a line needs a window of two or more years")
    midpoint = (window - 1) / 2
    sxx = window * (window**2 - 1) / 12
    weights = [
        1 / window + (i - midpoint) * (window - midpoint) / sxx for i in range(window)
    ]
    history = [get("units", col("offset") + (i - window)) for i in range(window)]
    return (
        series.select("*", posexplode("units").alias("offset", "actual"))
        .filter(col("offset") >= window)
        .select(
            *get_series_keys(series),
            (col("start_year") + col("offset")).alias("target_year"),
            "actual",
            sum(weight * value for weight, value in zip(weights, history)).alias(
                "trend_forecast"
            ),
            history[-1].alias("naive_forecast"),
        )
    )


def find_turning_points(series: DataFrame) -> DataFrame:
    """Find the interior year that is the best knot for a two-segment piecewise linear fit.

    Ties go to the earliest year, and a constant series gives null. Each fit is the linear trend
    plus one hinge term, max(0, year - knot). The hinge's contribution has a closed form in the
    trend's residuals and sums of consecutive integers, so no linear system is solved.
    """
    n = col("n")
    slope = col("slope")
    sxx = col("sxx")
    explained_ss = slope**2 * sxx

    def fit_at_knot(knot: Column) -> Column:
        n_after = (n - 1 - knot).cast("double")
        hinge_sum = n_after * (n_after + 1) / 2
        hinge_sum_sq = hinge_sum * (2 * n_after + 1) / 3
        hinge_slope = (hinge_sum_sq + (knot - (n - 1) / 2) * hinge_sum) / sxx
        hinge_sse = hinge_sum_sq - hinge_sum**2 / n - hinge_slope**2 * sxx
        tail = F.slice("residuals", knot + 1, n)
        return let(
            array_sum(transform(tail, lambda residual, i: residual * i)) / hinge_sse,
            lambda slope_change: struct(
                (col("start_year") + knot).alias("turn_year"),
                (slope - slope_change * hinge_slope).alias("slope_before"),
                (slope - slope_change * hinge_slope + slope_change).alias(
                    "slope_after"
                ),
                try_divide(
                    explained_ss + slope_change**2 * hinge_sse,
                    explained_ss + col("sse"),
                ).alias("r2"),
            ),
        )

    can_fit = (n > 2) & (array_min("units") < array_max("units"))
    fits = when(can_fit, transform(sequence(lit(1), n - 2), fit_at_knot))
    best_fit = let(
        array_max("fits.r2"),
        lambda max_r2: get(
            F.filter("fits", lambda fit: fit.r2 >= max_r2 - FIT_TIE_TOLERANCE), 0
        ),
    )
    with_best_fit = compute_once(compute_once(_lines(series), fits=fits), best=best_fit)
    return with_best_fit.select(*get_series_keys(series), "best.*")


def _lines(series: DataFrame) -> DataFrame:
    """Add the OLS fit, its ``residuals`` and ``noise`` (the SSE, or null for a perfect fit).

    Values are offset by the first value and years are centered, which gives a constant series a
    slope of exactly zero and preserves precision for large values.
    """
    n = size("units")
    slope = col("slope")
    level = col("level")
    first_value = get("units", 0)
    midpoint = (n - 1) / 2
    sxx = when(n > 1, n * (n**2 - 1) / 12)
    fitted = compute_once(
        series,
        n=n,
        sxx=sxx,
        mid_year=col("start_year") + midpoint,
        level=array_sum(col("units"), lambda x: x - first_value) / n,
        slope=array_sum(
            transform("units", lambda x, i: (x - first_value) * (i - midpoint))
        )
        / sxx,
    )
    residuals = transform(
        "units", lambda x, i: x - first_value - level - slope * (i - midpoint)
    )
    sse = col("sse")
    explained_ss = slope**2 * col("sxx")
    return (
        compute_once(fitted, residuals=residuals)
        .withColumn("sse", array_sum(col("residuals"), lambda x: x * x))
        .withColumns(
            {
                "intercept": first_value + level - slope * col("mid_year"),
                "r2": try_divide(explained_ss, explained_ss + sse),
                "noise": when(sse > PERFECT_FIT_TOLERANCE * (explained_ss + sse), sse),
            }
        )
    )


def _condition_number() -> Column:
    """Compute the design matrix's condition number from its Gram matrix's trace and determinant."""
    n, sxx = col("n"), col("sxx")
    half_trace = (n + n * col("mid_year") ** 2 + sxx) / 2
    determinant = n * sxx
    return (half_trace + sqrt(half_trace**2 - determinant)) / sqrt(determinant)
