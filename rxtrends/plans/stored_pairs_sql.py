"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.stored_pairs`."""

from rxtrends.plans.inputs_sql import parse_number_sql

_VALID_PAIRS = f"""
    WITH split AS (SELECT *, string_split(rtrim(line, chr(9)), ',') AS fields FROM pair_lines)
    SELECT line_id, folder,
        if(len(fields) = 3, fields[1], fields[1] || ' ' || fields[2]) AS source,
        if(len(fields) = 3, fields[2], fields[3] || ' ' || fields[4]) AS target,
        {parse_number_sql("fields[-1]")} AS corr
    FROM split
    WHERE len(fields) IN (3, 5) AND NOT list_contains(fields, '')
        AND (corr IS NOT NULL OR fields[-1] = 'NaN')
"""

LABEL_PAIR_FILES = f"SELECT folder, source, target, corr FROM ({_VALID_PAIRS})"

SKIM_PAIR_FILES = f"""
    SELECT line_id, folder, source || '-' || target AS pair, corr
    FROM ({_VALID_PAIRS}) WHERE corr < -0.89::DOUBLE
"""

PIVOT_PAIR_FILES = f"""
    WITH cells AS (
        SELECT folder, source, target, count(*) AS versions, max(corr) AS corr
        FROM (SELECT DISTINCT * FROM ({LABEL_PAIR_FILES})) GROUP BY ALL
    )
    SELECT folder, source,
        row_number() OVER (PARTITION BY folder ORDER BY source)::INT AS "position",
        list(if(versions = 1, corr, NULL) ORDER BY target) AS corrs,
        count(*) FILTER (versions > 1) AS conflicts
    FROM (SELECT DISTINCT folder, source FROM cells)
    JOIN (SELECT DISTINCT folder, target FROM cells) USING (folder)
    LEFT JOIN cells USING (folder, source, target)
    GROUP BY folder, source
"""
