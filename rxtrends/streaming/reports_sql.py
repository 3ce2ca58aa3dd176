"""DuckDB reference queries for the final results of :mod:`rxtrends.streaming.reports`."""

from rxtrends.plans.ingest_sql import READ_UTILIZATION_BY_POSITION
from rxtrends.plans.inputs_sql import CLASS_REPORTS, STUDY_TOTALS

STREAM_ANNUAL_TOTALS = f"""
    SELECT drug_class, ndc, state, year, sum(units) AS units, count(*) AS reports
    FROM ({CLASS_REPORTS}) GROUP BY ALL
"""

STREAM_TOP_DRUGS = f"""
    SELECT year,
        row_number() OVER (PARTITION BY year ORDER BY round(units, 3) DESC, ndc DESC)::INT AS rank,
        ndc, units
    FROM (
        SELECT year, ndc, sum(units) AS units FROM ({STUDY_TOTALS})
        WHERE drug_class = 'opioid' GROUP BY ALL
    )
    QUALIFY rank <= 10
"""

STREAM_CSV_INGEST = f"""
    SELECT file_name, count(year) AS accepted, count(*) - count(year) AS rejected,
        coalesce(sum(units), 0) AS units
    FROM utilization_lines LEFT JOIN ({READ_UTILIZATION_BY_POSITION}) USING (file_name, line_no)
    WHERE line_no <> 1 GROUP BY ALL
"""
