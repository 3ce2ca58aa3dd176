"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.ingest`."""

from rxtrends.plans.inputs_sql import (
    CLEAN_REPORTS,
    LIST_ENTRIES,
    NONOPIOID_CODES,
    OPIOID_CODES,
    POPULATION,
    REPAIRED_COLUMNS,
    SEGMENT_NDC,
    IS_USABLE_REPORT,
    VALID_YEAR,
    dense_series_sql,
    parse_number_sql,
    parse_package_code_sql,
    padded,
)
from rxtrends.sources.schemas import PRODUCT_COLUMNS, REPORT_COLUMNS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _split_fields_sql(table: str) -> str:
    """Return SQL that splits CSV lines into a ``fields`` array, dropping malformed lines."""
    return f"""
        SELECT file_name, line_no, [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] AS fields
        FROM (
            SELECT *, if(line_no = 1 AND line[1] = chr(65279), line[2:], line) AS text FROM {table}
        )
        WHERE regexp_full_match(text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
    """


def _parse_by_position_sql(table: str, columns: tuple[str, ...]) -> str:
    select_list = ", ".join(
        f"fields[{position}] AS {name}" for position, name in enumerate(columns, 1)
    )
    return f"""
        SELECT file_name, line_no, {select_list} FROM ({_split_fields_sql(table)})
        WHERE line_no <> 1 AND len(fields) = {len(columns)}
    """


def _blank_to_null_sql(column: str) -> str:
    is_blank = f"{column} = 'N/A' OR trim({column}, ' ' || chr(160)) = ''"
    return f"if({is_blank}, NULL, {column}) AS {column}"


def _parse_date_sql(column: str) -> str:
    matches_format = f"regexp_full_match({column}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')"
    parsed = f"try_strptime({column}, '%m/%d/%Y')::DATE"
    return f"CASE WHEN {matches_format} AND {column} NOT LIKE '%0000' THEN {parsed} END AS {column}"


CLEAN_UTILIZATION = CLEAN_REPORTS
POPULATION_BY_YEAR = POPULATION

CATALOG_KEYS = (
    f"SELECT drug_class, ndc, count(*) AS entries FROM ({LIST_ENTRIES}) GROUP BY ALL"
)

READ_UTILIZATION_BY_POSITION = f"""
    SELECT * REPLACE (TRY_CAST(year AS INT) AS year) FROM (
        SELECT * REPLACE ({REPAIRED_COLUMNS})
        FROM ({_parse_by_position_sql("utilization_lines", REPORT_COLUMNS)}) WHERE {VALID_YEAR}
    )
"""

READ_UTILIZATION_BY_HEADER = f"""
    WITH lines AS ({_split_fields_sql("utilization_lines")}),
    headers AS (
        SELECT file_name, [lower(name) FOR name IN fields] AS names FROM lines WHERE line_no = 1
    ),
    named AS (
        SELECT file_name, line_no,
            fields[list_position(names, 'utilization type')] AS utilization_type,
            fields[list_position(names, 'state')] AS state,
            fields[list_position(names, 'ndc')] AS ndc,
            fields[list_position(names, 'year')] AS year,
            fields[list_position(names, 'quarter')] AS quarter,
            fields[list_position(names, 'suppression used')] AS suppression_used,
            fields[list_position(names, 'units reimbursed')] AS units
        FROM lines JOIN headers USING (file_name)
        WHERE line_no <> 1 AND len(fields) = len(names) AND list_has_all(names, [
            'utilization type', 'state', 'ndc', 'year', 'quarter', 'suppression used',
            'units reimbursed'
        ])
    )
    SELECT * REPLACE (TRY_CAST(year AS INT) AS year, {parse_number_sql("units")} AS units)
    FROM named WHERE {VALID_YEAR}
"""

READ_OPIOID_LIST_FILES = f"""
    SELECT file_name, line_no, {padded("fields[1]")} AS ndc, fields[2] AS drug,
        {parse_number_sql("fields[3]")} AS strength_per_unit, {parse_number_sql("fields[4]")} AS mme_factor
    FROM ({_split_fields_sql("catalog_lines")})
    WHERE starts_with(file_name, 'opioid/') AND len(fields) = 4 AND ndc IS NOT NULL
"""

READ_PRODUCT_LIST_FILES = f"""
    SELECT file_name, line_no, {parse_package_code_sql("ndc_package_code")} AS ndc,
        {_blank_to_null_sql("proprietary_name")}, {_blank_to_null_sql("strength")}, {_blank_to_null_sql("dosage_form")},
        {_blank_to_null_sql("labeler_name")}, {_blank_to_null_sql("substance_name")}, {_blank_to_null_sql("package_description")},
        {_parse_date_sql("start_marketing_date")}, {_parse_date_sql("end_marketing_date")}
    FROM ({_parse_by_position_sql("catalog_lines", PRODUCT_COLUMNS)})
    WHERE starts_with(file_name, 'nonopioid/') AND ndc IS NOT NULL
"""

_DELIVERED_CLASS_REPORTS = f"""
    WITH usable AS (
        SELECT {padded("ndc")} AS ndc, {SEGMENT_NDC} AS segment_ndc, year, units
        FROM ({READ_UTILIZATION_BY_POSITION}) WHERE {IS_USABLE_REPORT}
    )
    SELECT 'opioid' AS drug_class, ndc, year, units FROM usable
    WHERE ndc IN ({OPIOID_CODES} UNION SELECT ndc FROM ({READ_OPIOID_LIST_FILES}))
    UNION ALL
    SELECT 'nonopioid', segment_ndc, year, units FROM usable
    WHERE segment_ndc IN ({NONOPIOID_CODES} UNION SELECT ndc FROM ({READ_PRODUCT_LIST_FILES}))
"""

TRENDS_FROM_CSV_FILES = dense_series_sql(_DELIVERED_CLASS_REPORTS, "drug_class, ndc")

UNION_REPORT_SOURCES = f"""
    SELECT state, year, count(*) FILTER (is_stored) AS table_rows,
        count(*) FILTER (NOT is_stored) AS file_rows, sum(units) AS units
    FROM (
        SELECT state, year, units, true AS is_stored FROM ({CLEAN_REPORTS})
        UNION ALL
        SELECT state, year, units, false FROM ({READ_UTILIZATION_BY_HEADER}) WHERE {IS_USABLE_REPORT}
    ) GROUP BY ALL
"""

LOAD_UTILIZATION_STORE = f"""
    SELECT year, count(*) AS reports, count(DISTINCT state) AS states, count(DISTINCT ndc) AS drugs,
        sum(units) AS units
    FROM ({CLEAN_REPORTS}) GROUP BY ALL
"""
