"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.trends`."""

from rxtrends.plans.inputs_sql import (
    CLASS_REPORTS,
    NATIONAL_SERIES,
    REPAIRED_REPORTS,
    STATE_SERIES,
    IS_USABLE_REPORT,
    VALID_YEAR,
    dense_series_sql,
    parse_number_sql,
    stripped,
)


def _filter_class_sql(series_sql: str, drug_class: str) -> str:
    return f"SELECT * EXCLUDE (drug_class) FROM ({series_sql}) WHERE drug_class = '{drug_class}'"


def top_ten_sql(series_sql: str, *keys: str) -> str:
    """Build a query for the yearly rows of each class's top ten series by total units."""
    group_keys = ", ".join(["drug_class", *keys])
    tie_breakers = ", ".join(f"{name} DESC" for name in keys)
    return f"""
        WITH series AS ({series_sql}),
        ranked AS (
            SELECT {group_keys},
                row_number() OVER (
                    PARTITION BY drug_class ORDER BY round(sum(units), 3) DESC, {tie_breakers}
                )::INT AS rank,
                sum(units) AS total
            FROM series GROUP BY {group_keys}
        )
        SELECT * FROM ranked JOIN series USING ({group_keys}) WHERE rank <= 10
    """


OPIOID_NATIONAL_TREND = _filter_class_sql(NATIONAL_SERIES, "opioid")
OPIOID_STATE_TREND = _filter_class_sql(STATE_SERIES, "opioid")
NONOPIOID_NATIONAL_TREND = _filter_class_sql(NATIONAL_SERIES, "nonopioid")
NONOPIOID_STATE_TREND = _filter_class_sql(STATE_SERIES, "nonopioid")

TOP_NATIONAL_TRENDS = top_ten_sql(NATIONAL_SERIES, "ndc")
TOP_STATE_TRENDS = top_ten_sql(STATE_SERIES, "ndc", "state")

ANNUAL_TOTALS = f"""
    SELECT drug_class, ndc, state, year, sum(units) AS units FROM ({CLASS_REPORTS}) GROUP BY ALL
"""

TREND_YEAR_COLUMNS = f"""
    SELECT drug_class, ndc,
        {", ".join(f"sum(units) FILTER (year = {year}) AS y{year}" for year in range(1992, 2019))}
    FROM ({NATIONAL_SERIES}) GROUP BY ALL
"""

YEARLY_UNITS_ALL_DRUGS = f"""
    WITH repaired AS (
        SELECT year, sum(units) AS units FROM ({REPAIRED_REPORTS})
        WHERE suppression_used = 'false' AND units IS NOT NULL GROUP BY ALL
    ),
    unrepaired AS (
        SELECT TRY_CAST(year AS INT) AS year, sum({parse_number_sql("units")}) AS units_unrepaired
        FROM utilization WHERE {VALID_YEAR} AND suppression_used = 'false'
        GROUP BY ALL HAVING units_unrepaired IS NOT NULL
    )
    SELECT * FROM repaired FULL JOIN unrepaired USING (year)
"""

_LEGACY_CLASS_REPORTS = f"""
    WITH usable AS (SELECT * FROM ({REPAIRED_REPORTS}) WHERE {IS_USABLE_REPORT})
    SELECT 'opioid' AS drug_class, {stripped("ndc")} AS legacy_key, year, units
    FROM usable WHERE legacy_key IN (SELECT ndc FROM opioid_catalog)
    UNION ALL
    SELECT 'nonopioid',
        {stripped("labeler_code")} || {stripped("product_code")} || {stripped("package_size")}
            AS legacy_key,
        year, units
    FROM usable
    WHERE legacy_key IN (SELECT translate(ndc_package_code, '-"', '') FROM product_catalog)
"""

LEGACY_KEY_TRENDS = dense_series_sql(_LEGACY_CLASS_REPORTS, "drug_class, legacy_key")
