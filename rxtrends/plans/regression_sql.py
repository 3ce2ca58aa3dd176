"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.regression`."""

from rxtrends.plans.inputs_sql import NATIONAL_SERIES, STATE_SERIES

# The 97.5th percentiles of Student's t distribution with 9 and 19 degrees of freedom.
_CRITICAL_T = "CASE n WHEN 11 THEN 2.262157162798205 WHEN 21 THEN 2.093024054408309 END"


def residuals(points_sql: str, keys: str) -> str:
    """Return SQL that regresses ``y`` on ``year`` per key and adds the fit and ``residual``."""
    return f"""
        WITH points AS ({points_sql}),
        lines AS (
            SELECT {keys}, count(*)::INT AS n, avg(year) AS mid_year, avg(y) AS mean,
                regr_sxx(y, year) AS sxx, if(min(y) = max(y), NULL, regr_syy(y, year)) AS syy,
                if(min(y) = max(y), 0, regr_slope(y, year)) AS slope
            FROM points GROUP BY ALL
        )
        SELECT *, mean - slope * mid_year AS intercept,
            y - mean - slope * (year - mid_year) AS residual
        FROM points JOIN lines USING ({keys})
    """


def fits(points_sql: str, keys: str) -> str:
    """Return SQL for each key's OLS fit and residual moments; ``sse`` is null for a perfect fit."""
    return f"""
        SELECT {keys}, n, mid_year, sxx, slope, intercept, 1 - sum(residual ** 2) / syy AS r2,
            CASE WHEN sum(residual ** 2) > 1e-12 * syy THEN sum(residual ** 2) END AS sse,
            avg(residual ** 3) AS third, avg(residual ** 4) AS fourth, sum(step ** 2) AS steps
        FROM (
            SELECT *, residual - lag(residual) OVER (PARTITION BY {keys} ORDER BY year) AS step
            FROM ({residuals(points_sql, keys)})
        )
        GROUP BY {keys}, n, mid_year, sxx, syy, slope, intercept
    """


def _p_value_sql(t_stat: str) -> str:
    """Return SQL for the two-tailed p-value of a t statistic.

    Integrates the Student's t density with Simpson's rule after a trigonometric substitution.
    """

    def integral_sql(angle: str) -> str:
        weight = "if(i IN (0, 2000), 1, 2 + 2 * (i % 2))"
        integrand = f"sin({angle} * i / 2000) ** (n - 3)"
        return f"{angle} * list_sum([{weight} * {integrand} FOR i IN range(2001)])"

    return f"({integral_sql(f'atan2(sqrt(n - 2), abs({t_stat}))')}) / ({integral_sql('pi() / 2')})"


def _t_test_sql(coef: str, variance_factor: str) -> str:
    return f"""
        sqrt(sse / (n - 2) * ({variance_factor})) AS {coef}_se, {coef} / {coef}_se AS {coef}_t,
        {_p_value_sql(f"{coef}_t")} AS {coef}_p,
        {coef} - {_CRITICAL_T} * {coef}_se AS {coef}_low,
        {coef} + {_CRITICAL_T} * {coef}_se AS {coef}_high
    """


def _diagnostics_sql(points_sql: str, keys: str) -> str:
    return f"""
        SELECT {keys}, n, mid_year, sxx,
            third / (sse / n) ** 1.5 AS skew, fourth / (sse / n) ** 2 AS kurtosis,
            steps / sse AS durbin_watson,
            n / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4) AS jarque_bera,
            exp(-jarque_bera / 2) AS jarque_bera_p
        FROM ({fits(points_sql, keys)})
    """


YEARLY_MEAN_UNITS = f"""
    SELECT drug_class, year, count(*) AS drugs, avg(units) AS mean_units
    FROM ({NATIONAL_SERIES}) WHERE year <= 2017 GROUP BY ALL
"""

_CLASS_MEANS = f"""
    SELECT drug_class, first_year, year, mean_units AS y
    FROM ({YEARLY_MEAN_UNITS}), (VALUES (1997), (2007)) starts(first_year) WHERE year >= first_year
"""

_STATE_POINTS = (
    f"SELECT *, units AS y FROM ({STATE_SERIES}) WHERE year BETWEEN 1997 AND 2017"
)
_RECENT_POINTS = (
    f"SELECT *, units AS y FROM ({NATIONAL_SERIES}) WHERE year BETWEEN 2007 AND 2017"
)

MEAN_TREND_REGRESSION = f"""
    SELECT drug_class, first_year, n, slope, intercept, r2,
        1 - (1 - r2) * (n - 1) / (n - 2) AS adj_r2,
        {_t_test_sql("slope", "1 / sxx")}, {_t_test_sql("intercept", "1 / n + mid_year ** 2 / sxx")},
        slope_t ** 2 AS f_stat, slope_p AS f_p,
        -n / 2 * (ln(2 * pi() * sse / n) + 1) AS log_likelihood,
        4 - 2 * log_likelihood AS aic, 2 * ln(n) - 2 * log_likelihood AS bic
    FROM ({fits(_CLASS_MEANS, "drug_class, first_year")})
"""

MEAN_TREND_PREDICTIONS = f"""
    SELECT drug_class, first_year, year, y AS mean_units, y - residual AS fitted, residual
    FROM ({residuals(_CLASS_MEANS, "drug_class, first_year")})
"""

MEAN_TREND_DIAGNOSTICS = f"""
    WITH moments AS (
        SELECT * REPLACE (n::DOUBLE AS n)
        FROM ({_diagnostics_sql(_CLASS_MEANS, "drug_class, first_year")})
    ),
    terms AS (
        SELECT *,
            skew * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS skew_score,
            sqrt(6 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
                / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) - 2) - 1 AS w2,
            (kurtosis - 3 * (n - 1) / (n + 1)) * (n + 1)
                * sqrt((n + 3) * (n + 5) / (24 * n * (n - 2) * (n - 3))) AS kurtosis_score,
            216 * (n * n - 5 * n + 2) ** 2 * (n + 3) * (n + 5)
                / (((n + 7) * (n + 9)) ** 2 * n * (n - 2) * (n - 3)) AS b1,
            6 + 16 / b1 + 8 * sqrt(b1 + 4) / b1 AS a,
            skew_score / sqrt(2 / (w2 - 1)) AS u,
            (n + n * mid_year ** 2 + sxx) / sqrt(n * sxx) AS spread
        FROM moments
    )
    SELECT drug_class, first_year, skew, kurtosis, durbin_watson, jarque_bera, jarque_bera_p,
        ln(u + sqrt(u * u + 1)) ** 2 * 2 / ln(w2) + 4.5 * a * (
            1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + kurtosis_score * sqrt(2 / (a - 4))))
        ) ** 2 AS omnibus,
        exp(-omnibus / 2) AS omnibus_p, (spread + sqrt(spread ** 2 - 4)) / 2 AS condition_number
    FROM terms
"""

DRUG_STATE_TREND_FITS = f"""
    SELECT drug_class, ndc, state, slope, intercept, r2
    FROM ({fits(_STATE_POINTS, "drug_class, ndc, state")})
"""

DRUG_TREND_DIAGNOSTICS = f"""
    SELECT * EXCLUDE (n, mid_year, sxx)
    FROM ({_diagnostics_sql(_STATE_POINTS, "drug_class, ndc, state")})
"""

DRUG_TREND_SIGNIFICANCE = f"""
    SELECT drug_class, ndc, slope, {_t_test_sql("slope", "1 / sxx")},
        if(slope_p < 0.05, if(slope > 0, 'rising', 'falling'), 'none') AS direction
    FROM ({fits(_RECENT_POINTS, "drug_class, ndc")})
"""

_STATE_MEANS = f"""
    SELECT drug_class, state, year, count(*) AS drugs, avg(y) AS y
    FROM ({_STATE_POINTS}) GROUP BY ALL
"""

STATE_MEAN_TREND_FITS = f"""
    SELECT drug_class, state, year, drugs, y AS mean_units, slope, y - residual AS fitted, residual
    FROM ({residuals(_STATE_MEANS, "drug_class, state")})
"""

TREND_FORECAST_BACKTEST = f"""
    WITH forecasts AS (
        SELECT *, lag(units) OVER (PARTITION BY drug_class, ndc, state ORDER BY year) AS naive,
            avg(units) OVER decade + 5.5 * regr_slope(units, year) OVER decade AS trend
        FROM ({STATE_SERIES})
        WINDOW decade AS (
            PARTITION BY drug_class, ndc, state ORDER BY year
            ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
        )
    )
    SELECT drug_class, year AS target_year, count(*) AS series,
        avg(abs(trend - units)) AS trend_error, avg(abs(naive - units)) AS naive_error
    FROM forecasts WHERE year BETWEEN 2002 AND 2017 GROUP BY ALL
"""

# Piecewise linear fit on two regressors (years before and after the breakpoint), solved by
# Cramer's rule.
TREND_TURNING_POINTS = f"""
    WITH points AS (
        SELECT *, least(year - turn, 0) AS a, greatest(year - turn, 0) AS b,
            units - min(units) OVER (PARTITION BY drug_class, ndc, state) AS y
        FROM ({STATE_SERIES}), range(1993, 2017) turns(turn) WHERE year <= 2017
    ),
    moments AS (
        SELECT drug_class, ndc, state, turn, var_pop(a) AS aa, var_pop(b) AS bb,
            covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS b_y,
            var_pop(y) AS yy, if(max(y) > 0, aa * bb - ab * ab, NULL) AS determinant
        FROM points GROUP BY drug_class, ndc, state, turn
    ),
    fits AS (
        SELECT drug_class, ndc, state, turn, (ay * bb - b_y * ab) / determinant AS slope_before,
            (b_y * aa - ay * ab) / determinant AS slope_after,
            (slope_before * ay + slope_after * b_y) / yy AS r2
        FROM moments
    ),
    best AS (
        FROM fits
        QUALIFY r2 IS NULL OR r2 >= max(r2) OVER (PARTITION BY drug_class, ndc, state) - 1e-9
    )
    SELECT drug_class, ndc, state, if(r2 IS NULL, NULL, turn)::INT AS turn_year,
        slope_before, slope_after, r2
    FROM best QUALIFY turn = min(turn) OVER (PARTITION BY drug_class, ndc, state)
"""
