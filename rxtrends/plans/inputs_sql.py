"""Shared DuckDB SQL fragments. Each input table is expected as a view of the same name."""

IS_SWAPPED_YEAR = (
    "year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010')"
)
VALID_YEAR = "regexp_full_match(year, '[0-9]{4}')"
STUDY_YEARS = "(SELECT range::INT AS year FROM range(1992, 2019))"


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({text} AS DOUBLE)"
    is_decimal = f"regexp_full_match({text}, '{pattern}')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def padded(text: str, width: int = 11) -> str:
    """Return SQL that zero-pads a digit string to ``width``, or null if invalid or too long."""
    is_valid = f"regexp_full_match({text}, '[0-9]{{1,{width}}}')"
    return f"CASE WHEN {is_valid} THEN lpad({text}, {width}, '0') END"


def ndc_from_segments_sql(labeler: str, product: str, package: str) -> str:
    """Return SQL that builds an 11-digit NDC from its three segments."""
    return f"({padded(labeler, 5)} || {padded(product, 4)} || {padded(package, 2)})"


def parse_package_code_sql(text: str) -> str:
    """Return SQL that normalizes a hyphenated package code to an 11-digit NDC."""
    segments = (f"split_part({text}, '-', {position})" for position in (1, 2, 3))
    return f"CASE WHEN len(string_split({text}, '-')) = 3 THEN {ndc_from_segments_sql(*segments)} END"


def stripped(text: str) -> str:
    """Return SQL that strips leading zeros, always keeping the last character."""
    return f"coalesce(nullif(ltrim({text}, '0'), ''), right({text}, 1))"


def dense_series_sql(source_sql: str, keys: str) -> str:
    """Return SQL that sums units per key and study year, filling missing years with zero."""
    return f"""
        WITH sums AS (SELECT {keys}, year, sum(units) AS units FROM ({source_sql}) GROUP BY ALL)
        SELECT {keys}, year, coalesce(units, 0) AS units
        FROM (SELECT DISTINCT {keys} FROM sums) CROSS JOIN {STUDY_YEARS}
        LEFT JOIN sums USING ({keys}, year)
    """


SEGMENT_NDC = ndc_from_segments_sql("labeler_code", "product_code", "package_size")

REPAIRED_COLUMNS = f"""
    if({IS_SWAPPED_YEAR}, units, suppression_used) AS suppression_used,
    {parse_number_sql(f"if({IS_SWAPPED_YEAR}, suppression_used, units)")} AS units
"""

REPAIRED_REPORTS = f"""
    SELECT * REPLACE (TRY_CAST(year AS INT) AS year)
    FROM (SELECT * REPLACE ({REPAIRED_COLUMNS}) FROM utilization WHERE {VALID_YEAR})
"""

IS_USABLE_REPORT = (
    "suppression_used IS DISTINCT FROM 'true' AND state <> 'XX' AND units IS NOT NULL"
)

CLEAN_REPORTS = f"""
    SELECT utilization_type, state, {padded("ndc")} AS ndc, {SEGMENT_NDC} AS segment_ndc, year,
        CASE WHEN quarter IN ('1', '2', '3', '4') THEN TRY_CAST(quarter AS INT) END AS quarter,
        units, {parse_number_sql("prescriptions")} AS prescriptions, {parse_number_sql("total_amount")} AS total_amount
    FROM ({REPAIRED_REPORTS}) WHERE {IS_USABLE_REPORT}
"""

LIST_ENTRIES = f"""
    SELECT * FROM (
        SELECT 'opioid' AS drug_class, {padded("ndc")} AS ndc, drug AS name FROM opioid_catalog
        UNION ALL
        SELECT 'nonopioid', {parse_package_code_sql("ndc_package_code")}, list_name FROM product_catalog
    ) WHERE ndc IS NOT NULL
"""

OPIOID_CODES = f"SELECT ndc FROM ({LIST_ENTRIES}) WHERE drug_class = 'opioid'"
NONOPIOID_CODES = f"SELECT ndc FROM ({LIST_ENTRIES}) WHERE drug_class = 'nonopioid'"

CLASS_REPORTS = f"""
    WITH clean AS ({CLEAN_REPORTS})
    SELECT 'opioid' AS drug_class, * FROM clean WHERE ndc IN ({OPIOID_CODES})
    UNION ALL
    SELECT 'nonopioid', * REPLACE (segment_ndc AS ndc) FROM clean
    WHERE segment_ndc IN ({NONOPIOID_CODES})
"""

STUDY_TOTALS = f"""
    SELECT drug_class, ndc, state, year, sum(units) AS units
    FROM ({CLASS_REPORTS}) WHERE year BETWEEN 1992 AND 2018 GROUP BY ALL
"""

NATIONAL_SERIES = dense_series_sql(CLASS_REPORTS, "drug_class, ndc")
STATE_SERIES = dense_series_sql(CLASS_REPORTS, "drug_class, ndc, state")

POPULATION = """
    SELECT state, name[2:]::INT AS year, population
    FROM state_population
    UNPIVOT INCLUDE NULLS (population FOR name IN (COLUMNS('^y[0-9]{4}$')))
"""
