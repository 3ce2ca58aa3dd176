"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.states`."""

from rxtrends.plans.ingest_sql import READ_UTILIZATION_BY_HEADER
from rxtrends.plans.inputs_sql import (
    CLEAN_REPORTS,
    OPIOID_CODES,
    POPULATION,
    REPAIRED_REPORTS,
    STUDY_TOTALS,
    padded,
)


def _state_totals_sql(reports_sql: str) -> str:
    return f"""
        SELECT state, sum(units) FILTER (year = 2000) AS units_2000,
            sum(units) FILTER (year = 2015) AS units_2015
        FROM ({reports_sql}) WHERE suppression_used = 'false' AND state <> 'XX'
        GROUP BY ALL HAVING units_2015 IS NOT NULL
    """


def _state_growth_sql(reports_sql: str) -> str:
    return f"""
        SELECT state, units_2000, units_2015, y2015 - y2000 AS population_change,
            (units_2015 - units_2000) / nullif(population_change, 0) AS ratio,
            units_2015 - units_2000 / nullif(population_change, 0) AS legacy_ratio
        FROM ({_state_totals_sql(reports_sql)}) LEFT JOIN state_population USING (state)
    """


STATE_GROWTH_RATIO = _state_growth_sql(REPAIRED_REPORTS)
DELIVERED_STATE_GROWTH = _state_growth_sql(READ_UTILIZATION_BY_HEADER)

STATE_TOTALS_CAPTIONED = f"""
    SELECT state, units_2015 AS units,
        row_number() OVER (ORDER BY round(units_2015, 3), state)::INT AS position,
        state || '<br>Total Reimbursement Amount: ' || printf('%.3f', units_2015) AS caption
    FROM ({_state_totals_sql(REPAIRED_REPORTS)})
"""

OPIOID_USE_BY_STATE = f"""
    WITH totals AS (
        SELECT state, year, sum(units) AS all_units,
            sum(if(ndc IN ({OPIOID_CODES}), units, 0)) AS opioid_units
        FROM ({CLEAN_REPORTS}) WHERE year BETWEEN 1992 AND 2018 GROUP BY state, year
    )
    SELECT totals.*,
        CASE WHEN abs(all_units) > 1e-6 THEN opioid_units / all_units END AS opioid_share,
        population, 1000 * opioid_units / nullif(population, 0) AS units_per_thousand
    FROM totals LEFT JOIN ({POPULATION}) USING (state, year)
"""

MORPHINE_EQUIVALENTS_BY_STATE = f"""
    WITH doses AS (
        SELECT {padded("ndc")} AS ndc, max(strength_per_unit * mme_factor) AS dose
        FROM opioid_catalog WHERE isfinite(strength_per_unit * mme_factor) GROUP BY 1
    ),
    totals AS (
        SELECT state, year, coalesce(sum(units * dose), 0) AS mme,
            sum(if(dose IS NULL, units, 0)) AS unrated_units
        FROM ({STUDY_TOTALS}) LEFT JOIN doses USING (ndc) WHERE drug_class = 'opioid' GROUP BY ALL
    )
    SELECT totals.*, mme / nullif(population, 0) AS mme_per_resident
    FROM totals LEFT JOIN ({POPULATION}) USING (state, year)
"""
