"""DuckDB SQL equivalents of the exact (non-sketch) jobs in :mod:`rxtrends.plans.breakdowns`."""

from rxtrends.plans.inputs_sql import (
    CLASS_REPORTS,
    LIST_ENTRIES,
    NATIONAL_SERIES,
    STUDY_TOTALS,
    STUDY_YEARS,
)

CLASS_TOTALS_ROLLUP = f"""
    SELECT drug_class, year,
        ['drug_state', 'drug', 'state', 'class'][grouping(ndc, state) + 1] AS level,
        ndc, state, sum(units) AS units, count(DISTINCT ndc) AS drugs
    FROM ({STUDY_TOTALS}) GROUP BY drug_class, year, CUBE (ndc, state)
"""

SUBSTANCE_TRENDS = f"""
    WITH substances AS (
        SELECT DISTINCT drug_class, ndc, coalesce(nullif(translate(
            trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), ''), 'unknown') AS substance
        FROM ({LIST_ENTRIES})
    )
    SELECT drug_class, substance, year, sum(units) AS units,
        count(*) FILTER (units > 1e-6) AS active_drugs
    FROM ({NATIONAL_SERIES}) JOIN substances USING (drug_class, ndc) GROUP BY ALL
"""

TOP_DRUGS_PER_STATE_YEAR = f"""
    WITH ranked AS (
        SELECT drug_class, state, year,
            row_number() OVER (
                PARTITION BY drug_class, state, year ORDER BY round(units, 3) DESC, ndc DESC
            )::INT AS rank,
            ndc, units
        FROM ({STUDY_TOTALS})
    ),
    earlier AS (SELECT drug_class, state, year + 1 AS year, ndc, rank AS previous_rank FROM ranked)
    SELECT * FROM ranked LEFT JOIN earlier USING (drug_class, state, year, ndc) WHERE rank <= 10
"""

LABELER_SHARES = f"""
    WITH labelers AS (
        SELECT drug_class, state, year, ndc[:5] AS labeler, count(DISTINCT ndc) AS drugs,
            sum(units) AS units
        FROM ({STUDY_TOTALS}) GROUP BY ALL
    )
    SELECT *, CASE WHEN abs(sum(units) OVER market) > 1e-6 THEN units / sum(units) OVER market END
        AS share
    FROM labelers WINDOW market AS (PARTITION BY drug_class, state, year)
"""

QUARTERLY_DRUG_TREND = f"""
    WITH sums AS (
        SELECT drug_class, ndc, year, quarter, sum(units) AS units FROM ({CLASS_REPORTS})
        WHERE quarter IS NOT NULL AND year BETWEEN 1992 AND 2018 GROUP BY ALL
    ),
    quarters AS (
        SELECT drug_class, ndc, year, quarter, coalesce(units, 0) AS units
        FROM (SELECT DISTINCT drug_class, ndc FROM sums)
        CROSS JOIN {STUDY_YEARS} CROSS JOIN (SELECT range::INT AS quarter FROM range(1, 5))
        LEFT JOIN sums USING (drug_class, ndc, year, quarter)
    )
    SELECT *,
        lag(units, 3) OVER drug + lag(units, 2) OVER drug + lag(units) OVER drug + units
            AS moving_total,
        units - lag(units, 4) OVER drug AS yearly_change
    FROM quarters WINDOW drug AS (PARTITION BY drug_class, ndc ORDER BY year, quarter)
"""

SPENDING_CHANGE_SPLIT = f"""
    WITH present AS (
        SELECT drug_class, state, ndc, year, sum(units) AS quantity, sum(total_amount) AS cost
        FROM ({CLASS_REPORTS})
        WHERE year BETWEEN 1992 AND 2018 AND units > 0 AND total_amount > 0 GROUP BY ALL
    )
    SELECT drug_class, state, year,
        coalesce(sum(b.cost), 0) AS spending, coalesce(sum(a.cost), 0) AS previous_spending,
        coalesce(sum(b.quantity * a.cost / a.quantity - a.cost), 0) AS volume_effect,
        coalesce(sum(b.cost - b.quantity * a.cost / a.quantity), 0) AS price_effect,
        coalesce(sum(b.cost) FILTER (a.cost IS NULL), 0) AS entering,
        coalesce(sum(a.cost) FILTER (b.cost IS NULL), 0) AS leaving
    FROM (SELECT * REPLACE (year + 1 AS year) FROM present) a
    FULL JOIN present b USING (drug_class, state, ndc, year)
    WHERE year BETWEEN 1993 AND 2018 GROUP BY ALL
"""
