"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.updates`, without persisted tables."""

from rxtrends.plans.ingest_sql import READ_OPIOID_LIST_FILES
from rxtrends.plans.inputs_sql import (
    CLEAN_REPORTS,
    OPIOID_CODES,
    dense_series_sql,
    padded,
)

_REPORT_KEY = "utilization_type, state, ndc, year, quarter"

_BASE_REPORTS = f"""
    SELECT {_REPORT_KEY}, sum(units) AS units FROM ({CLEAN_REPORTS})
    WHERE ndc IS NOT NULL AND quarter IS NOT NULL GROUP BY ALL
"""

LATEST_MESSAGES = f"""
    SELECT {_REPORT_KEY}, restatement_id, submitted_at, change_type, suppression_used, units
    FROM (SELECT * REPLACE ({padded("ndc")} AS ndc) FROM restatements)
    WHERE change_type IN ('U', 'D') AND quarter BETWEEN 1 AND 4 AND ndc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {_REPORT_KEY} ORDER BY submitted_at DESC, restatement_id DESC
    ) = 1
"""

MERGE_RESTATEMENTS = f"""
    SELECT {_REPORT_KEY}, coalesce(message.units, base.units) AS units,
        CASE WHEN restatement_id IS NULL THEN 'original'
            WHEN base.units IS NULL THEN 'added' ELSE 'restated' END AS origin,
        restatement_id
    FROM ({_BASE_REPORTS}) base FULL JOIN ({LATEST_MESSAGES}) message USING ({_REPORT_KEY})
    WHERE restatement_id IS NULL OR (
        change_type = 'U' AND suppression_used IS NOT TRUE AND state <> 'XX'
        AND isfinite(message.units)
    )
"""

REFRESH_TRENDS_AFTER_RESTATEMENTS = f"""
    SELECT ndc, year, coalesce(earlier.units, 0) AS units_before,
        coalesce(later.units, 0) AS units_after
    FROM ({dense_series_sql(_BASE_REPORTS, "ndc")}) earlier
    FULL JOIN ({dense_series_sql(MERGE_RESTATEMENTS, "ndc")}) later USING (ndc, year)
    WHERE ndc IN ({OPIOID_CODES})
"""

MERGE_CATALOG_SUPPLEMENT = f"""
    WITH entries AS (
        SELECT * REPLACE ({padded("ndc")} AS ndc) FROM opioid_catalog
        UNION ALL BY NAME ({READ_OPIOID_LIST_FILES})
    )
    SELECT ndc, drug, strength_per_unit, mme_factor,
        CASE WHEN file_name IS NULL THEN 'kept'
            WHEN bool_or(file_name IS NULL) OVER (PARTITION BY ndc) THEN 'replaced'
            ELSE 'added' END AS origin
    FROM entries WHERE ndc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ndc
        ORDER BY file_name DESC NULLS LAST, line_no DESC, strength_per_unit DESC NULLS LAST,
            mme_factor DESC NULLS LAST, drug DESC NULLS LAST
    ) = 1
"""
