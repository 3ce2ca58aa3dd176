"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.audits`."""

from rxtrends.plans.inputs_sql import (
    CLEAN_REPORTS,
    LIST_ENTRIES,
    NONOPIOID_CODES,
    REPAIRED_COLUMNS,
    SEGMENT_NDC,
    IS_SWAPPED_YEAR,
    VALID_YEAR,
    padded,
    stripped,
)

CLEANING_AUDIT = f"""
    WITH counts AS (
        SELECT state, year,
            CASE WHEN NOT {VALID_YEAR} THEN 'bad_year'
                WHEN suppression_used = 'true' THEN 'suppressed'
                WHEN state = 'XX' THEN 'no_state'
                WHEN units IS NULL THEN 'bad_units'
                ELSE 'kept' END AS outcome,
            count(*) AS reports
        FROM (SELECT * REPLACE ({REPAIRED_COLUMNS}) FROM utilization) GROUP BY ALL
    )
    SELECT *, reports / sum(reports) OVER (PARTITION BY state, year) AS share FROM counts
"""

COLUMN_LAYOUT_AUDIT = f"""
    SELECT TRY_CAST(year AS INT) AS year, reports, flags_in_place, flags_in_units,
        flags_in_units > flags_in_place AS looks_exchanged, listed,
        if(listed, flags_in_place, flags_in_units) AS misplaced
    FROM (
        SELECT year, {IS_SWAPPED_YEAR} AS listed, count(*) AS reports,
            count(*) FILTER (suppression_used IN ('true', 'false')) AS flags_in_place,
            count(*) FILTER (units IN ('true', 'false')) AS flags_in_units
        FROM utilization WHERE {VALID_YEAR} GROUP BY ALL
    )
"""

REPEATED_REPORT_KEYS = f"""
    SELECT utilization_type, state, ndc, year, quarter, count(*) AS reports,
        count(DISTINCT units) AS distinct_units, min(units) AS min_units, max(units) AS max_units,
        sum(units) AS total_units
    FROM ({CLEAN_REPORTS}) WHERE ndc IS NOT NULL AND quarter IS NOT NULL
    GROUP BY ALL HAVING reports > 1
"""

UNIT_OUTLIERS = f"""
    WITH sizes AS (
        SELECT utilization_type, state, ndc, year, quarter, units,
            units / prescriptions AS per_prescription
        FROM ({CLEAN_REPORTS}) WHERE units > 0 AND prescriptions > 0
    ),
    medians AS (SELECT ndc, median(per_prescription) AS drug_median FROM sizes GROUP BY ALL)
    SELECT * FROM sizes JOIN medians USING (ndc) WHERE per_prescription > 10 * drug_median
"""


def _stripped_segments_sql(separator: str, *segments: str) -> str:
    return f" || '{separator}' || ".join(map(stripped, segments))


DRUG_CODE_FORMS = f"""
    SELECT *, {padded("ndc")} AS padded_ndc, {SEGMENT_NDC} AS segment_ndc,
        coalesce(padded_ndc = segment_ndc, false) AS agree, {stripped("ndc")} AS stripped_ndc,
        {_stripped_segments_sql("", "labeler_code", "product_code", "package_size")}
            AS stripped_segments,
        {_stripped_segments_sql("-", "labeler_code", "product_code", "package_size")} AS hyphen_segments
    FROM (
        SELECT labeler_code, product_code, package_size, ndc, count(*) AS reports
        FROM utilization GROUP BY ALL
    )
"""

LEGACY_MATCH_AUDIT = f"""
    WITH drugs AS (
        SELECT segment_ndc AS ndc, count(*) AS reports, sum(units) AS units
        FROM ({CLEAN_REPORTS}) WHERE segment_ndc IS NOT NULL GROUP BY 1
    ),
    matched AS (
        SELECT *, {_stripped_segments_sql("", "ndc[1:5]", "ndc[6:9]", "ndc[10:11]")} AS legacy_key,
            ndc IN ({NONOPIOID_CODES}) AS is_listed
        FROM drugs
    )
    SELECT ndc, legacy_key, if(is_listed, 'missed', 'extra') AS outcome, reports, units FROM matched
    WHERE is_listed <> coalesce(
        legacy_key IN (SELECT translate(ndc_package_code, '-"', '') FROM product_catalog), false
    )
"""

CATALOG_COVERAGE = f"""
    WITH listed AS (
        SELECT ndc, if(count(DISTINCT drug_class) = 2, 'both', min(drug_class)) AS listed_as
        FROM ({LIST_ENTRIES}) GROUP BY ALL
    )
    SELECT ndc, coalesce(listed_as, 'none') AS listed_as, count(units) AS reports,
        coalesce(sum(units), 0) AS units, min(year) AS first_year, max(year) AS last_year
    FROM listed FULL JOIN ({CLEAN_REPORTS}) USING (ndc) WHERE ndc IS NOT NULL GROUP BY 1, 2
"""
