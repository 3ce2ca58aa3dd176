"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.archive`."""

from rxtrends.plans.inputs_sql import parse_number_sql
from rxtrends.plans.regression_sql import fits
from rxtrends.plans.similarity_sql import PEARSON, shapes

VALID_SERIES = f"""
    WITH split AS (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM series_lines),
    keyed AS (
        SELECT *, fields[1] AS ndc, if({parse_number_sql("fields[2]")} IS NULL, fields[2], NULL) AS state
        FROM split
    ),
    typed AS (
        SELECT *, [{parse_number_sql("text")} FOR text IN fields[if(state IS NULL, 2, 3):]] AS units
        FROM keyed
    )
    SELECT line_id, folder, ndc, state, start_year, units, line FROM typed
    WHERE ndc <> '' AND state IS DISTINCT FROM '' AND len(units) > 0
        AND list_count(units) = len(units)
"""

READ_SERIES_FILES = f"""
    SELECT line_id, folder, ndc, state,
        (start_year + generate_subscripts(units, 1) - 1)::INT AS year, unnest(units) AS units
    FROM ({VALID_SERIES})
"""

SLICE_SERIES_YEARS = f"""
    SELECT line_id, folder, ndc, state, min(year) AS start_year, list(units ORDER BY year) AS units
    FROM ({READ_SERIES_FILES}) WHERE year BETWEEN 2007 AND 2017 GROUP BY ALL
"""

SERIES_TOTALS = f"""
    SELECT line_id, folder, ndc, state, sum(units ORDER BY year) AS total,
        (count(*) FILTER (units > 0))::INT AS active_years,
        min(year) FILTER (units > 0) AS first_year, max(year) FILTER (units > 0) AS last_year,
        first(year ORDER BY units DESC, year) FILTER (units > 0) AS peak_year
    FROM ({READ_SERIES_FILES}) GROUP BY ALL
"""

SUM_SERIES_BY_STATE = f"""
    SELECT folder, state, year, sum(units) AS units, count(*) AS lines
    FROM ({READ_SERIES_FILES}) WHERE state IS NOT NULL GROUP BY ALL
"""

SUM_SERIES_NATIONAL = f"""
    SELECT folder, 'national' AS label, year, sum(units) AS units, count(*) AS lines
    FROM ({READ_SERIES_FILES}) WHERE state IS NULL GROUP BY ALL
"""

TOP_SERIES_PER_FOLDER = f"""
    WITH distinct_lines AS (
        SELECT *, list_sum(units) AS total FROM ({VALID_SERIES})
        QUALIFY line_id = min(line_id) OVER (PARTITION BY folder, line)
    )
    SELECT folder,
        row_number() OVER (PARTITION BY folder ORDER BY round(total, 3) DESC, line DESC)::INT
            AS rank,
        line_id, ndc, state, total
    FROM distinct_lines QUALIFY rank <= 10
"""

NORMALIZE_SERIES = f"""
    SELECT line_id, folder, ndc, state, year,
        CASE WHEN abs(total) > 1e-6 THEN units / total * 100 END AS "percent"
    FROM (SELECT *, sum(units) OVER (PARTITION BY line_id) AS total FROM ({READ_SERIES_FILES}))
"""


def _similarity_sql(
    series_sql: str, key_cols: str, label_expr: str, id_cols: str = ""
) -> str:
    """Build a query correlating labeled, normalized series with the same folder and year range."""
    with_year_range_sql = f"""
        SELECT *, {label_expr} AS name, min(year) OVER series AS first_year,
            max(year) OVER series AS last_year
        FROM ({series_sql}) WINDOW series AS (PARTITION BY {key_cols})
    """
    return f"""
        WITH shapes AS ({shapes(with_year_range_sql, f"{key_cols}, name, first_year, last_year", as_shares=True)})
        SELECT folder, {id_cols} a.name AS source, b.name AS target, {PEARSON} AS corr
        FROM shapes a JOIN shapes b USING (folder, first_year, last_year)
    """


_SUMMED_STATES = f"""
    WITH sums AS ({SUM_SERIES_BY_STATE}),
    axes AS (SELECT folder, range(min(year), max(year) + 1) AS years FROM sums GROUP BY ALL)
    SELECT folder, state, year, coalesce(units, 0) AS units
    FROM (SELECT folder, unnest(years) AS year FROM axes)
    JOIN (SELECT DISTINCT folder, state FROM sums) USING (folder)
    LEFT JOIN sums USING (folder, state, year)
"""

_TOP_SERIES = (
    f"FROM ({READ_SERIES_FILES}) SEMI JOIN ({TOP_SERIES_PER_FOLDER}) USING (line_id)"
)
_NATIONAL_SERIES = f"FROM ({READ_SERIES_FILES}) WHERE state IS NULL"

STORED_STATE_SIMILARITY = _similarity_sql(_SUMMED_STATES, "folder, state", "state")
_PAIR_ID_COLUMNS = "a.line_id AS left_id, b.line_id AS right_id,"
STORED_TOP_SIMILARITY = _similarity_sql(
    _TOP_SERIES,
    "folder, line_id",
    "concat_ws(' ', ndc, state, '#' || line_id)",
    _PAIR_ID_COLUMNS,
)

STORED_OPPOSING_DRUGS = f"""
    SELECT folder, left_id, right_id, source || '-' || target AS pair, corr
    FROM ({_similarity_sql(_NATIONAL_SERIES, "folder, line_id", "ndc", _PAIR_ID_COLUMNS)}) WHERE corr < -0.89
"""

_AXIS_MEANS = f"""
    WITH dated AS (
        SELECT *, min(year) OVER line AS axis_start, (count(*) OVER line)::INT AS axis_years
        FROM ({_NATIONAL_SERIES}) WINDOW line AS (PARTITION BY line_id)
    )
    SELECT folder, axis_start, axis_years, first_year, year, count(*) AS lines, avg(units) AS y
    FROM dated, (VALUES (1997), (2007)) starts(first_year)
    WHERE year BETWEEN first_year AND 2017 GROUP BY ALL
"""
_AXIS_KEYS = "folder, axis_start, axis_years, lines, first_year"

STORED_MEAN_TRENDS = f"""
    SELECT {_AXIS_KEYS}, n, if(n > 1, slope, NULL) AS slope,
        if(n > 1, intercept, NULL) AS intercept, r2
    FROM ({fits(_AXIS_MEANS, _AXIS_KEYS)})
"""
