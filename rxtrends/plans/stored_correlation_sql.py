"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.stored_correlation`."""

from rxtrends.plans.archive_sql import READ_SERIES_FILES
from rxtrends.plans.similarity_sql import PEARSON, shapes


def _correlate_lines_sql(left_filter: str, right_filter: str, keys: str) -> str:
    """Return SQL for the pairwise Pearson correlation of the series matching the two filters.

    Each series is shifted by its minimum for numerical stability.
    """
    return f"""
        WITH shifted AS (
            SELECT *, units - min(units) OVER line AS value, min(year) OVER line AS first_year,
                max(year) OVER line AS last_year
            FROM ({READ_SERIES_FILES}) WINDOW line AS (PARTITION BY line_id)
        )
        SELECT a.line_id AS left_id, b.line_id AS right_id, {keys},
            CASE WHEN max(a.value) > 0 AND max(b.value) > 0 THEN corr(a.value, b.value) END AS corr
        FROM (FROM shifted WHERE {left_filter}) a
        JOIN (FROM shifted WHERE {right_filter}) b USING (first_year, last_year, year)
        GROUP BY ALL
    """


CORRELATE_NATIONAL_SERIES = _correlate_lines_sql(
    "folder = 'opioid_national' AND state IS NULL",
    "folder = 'opioid_national' AND state IS NULL",
    "a.ndc AS left_ndc, b.ndc AS right_ndc",
)

CORRELATE_STATE_SERIES = _correlate_lines_sql(
    "folder = 'opioid_state' AND state IS NOT NULL",
    "folder = 'nonopioid_state' AND state IS NOT NULL",
    "a.ndc AS left_ndc, a.state AS left_state, b.ndc AS right_ndc, b.state AS right_state",
)

_DATED_LINES = f"""
    SELECT *, min(year) OVER line AS start_year, (count(*) OVER line)::INT AS years
    FROM ({READ_SERIES_FILES}) WHERE state IS NULL WINDOW line AS (PARTITION BY line_id)
"""
_SHARE_SHAPES = shapes(
    _DATED_LINES, "folder, line_id, ndc, start_year, years", as_shares=True
)

NORMALIZE_CORRELATE_CHAIN = f"""
    WITH shapes AS ({_SHARE_SHAPES})
    SELECT a.ndc AS opioid_ndc, b.ndc AS nonopioid_ndc, start_year, years, {PEARSON} AS corr
    FROM shapes a JOIN shapes b USING (start_year, years)
    WHERE a.folder = 'opioid_national' AND b.folder = 'nonopioid_national'
"""
