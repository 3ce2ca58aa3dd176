"""Brute-force DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.similarity`."""

from rxtrends.plans.inputs_sql import NATIONAL_SERIES, STATE_SERIES
from rxtrends.plans.trends_sql import TOP_NATIONAL_TRENDS, TOP_STATE_TRENDS, top_ten_sql


def shapes(series_sql: str, keys: str, as_shares: bool = False) -> str:
    """Return SQL that mean-centers each series as ``shape``, null if correlation is undefined."""
    share_factor = "CASE WHEN abs(list_sum(units)) > 1e-6 THEN 1 / list_sum(units) END"
    factor = share_factor if as_shares else "1"
    return f"""
        SELECT {keys}, CASE WHEN list_min(units) < list_max(units) AND factor IS NOT NULL
            THEN [(value - mean) * factor FOR value IN units] END AS shape
        FROM (
            SELECT *, {factor} AS factor, list_avg(units) AS mean
            FROM (SELECT {keys}, list(units ORDER BY year) AS units FROM ({series_sql}) GROUP BY ALL)
        )
    """


def _nonconstant_shapes_sql(series_sql: str, keys: str) -> str:
    return f"SELECT * FROM ({shapes(series_sql, keys)}) WHERE shape IS NOT NULL"


PEARSON = "list_cosine_similarity(a.shape, b.shape)"


def _similarity_sql(series_sql: str, label_expr: str) -> str:
    labeled_sql = f"SELECT *, {label_expr} AS name FROM ({series_sql})"
    return f"""
        WITH shapes AS ({shapes(labeled_sql, "drug_class, name", as_shares=True)})
        SELECT drug_class, a.name AS source, b.name AS target, {PEARSON} AS corr
        FROM shapes a JOIN shapes b USING (drug_class)
    """


_SUMMED_STATES = f"""
    SELECT drug_class, state, year, sum(units) AS units FROM ({STATE_SERIES}) GROUP BY ALL
"""

STATE_SIMILARITY = _similarity_sql(_SUMMED_STATES, "state")
TOP_STATE_SIMILARITY = _similarity_sql(top_ten_sql(_SUMMED_STATES, "state"), "state")
TOP_DRUG_SIMILARITY = _similarity_sql(TOP_NATIONAL_TRENDS, "ndc")
TOP_DRUG_STATE_SIMILARITY = _similarity_sql(TOP_STATE_TRENDS, "ndc || ' ' || state")

TOP_DRUG_MATRIX = f"""
    SELECT drug_class, source,
        row_number() OVER (PARTITION BY drug_class ORDER BY source)::INT AS position,
        {", ".join(f"cells[{position}] AS corr_{position:02d}" for position in range(1, 11))}
    FROM (
        SELECT drug_class, source, list(corr ORDER BY target) AS cells
        FROM ({TOP_DRUG_SIMILARITY}) GROUP BY ALL
    )
"""

OPPOSING_OPIOIDS = f"""
    SELECT source || '-' || target AS pair, corr FROM ({_similarity_sql(NATIONAL_SERIES, "ndc")})
    WHERE drug_class = 'opioid' AND corr < -0.89
"""

CROSS_CLASS_CORRELATION = f"""
    WITH shapes AS ({shapes(NATIONAL_SERIES, "drug_class, ndc", as_shares=True)})
    SELECT a.ndc AS opioid_ndc, b.ndc AS nonopioid_ndc, {PEARSON} AS corr
    FROM shapes a, shapes b WHERE a.drug_class = 'opioid' AND b.drug_class = 'nonopioid'
"""

ALL_OPPOSING_STATE_SERIES = f"""
    WITH shapes AS ({_nonconstant_shapes_sql(STATE_SERIES, "drug_class, ndc, state")})
    SELECT a.ndc AS opioid_ndc, a.state AS opioid_state,
        b.ndc AS nonopioid_ndc, b.state AS nonopioid_state, {PEARSON} AS corr
    FROM shapes a, shapes b
    WHERE a.drug_class = 'opioid' AND b.drug_class = 'nonopioid' AND corr < -0.89
"""

WITHIN_STATE_SUBSTITUTES = f"""
    WITH shapes AS ({_nonconstant_shapes_sql(STATE_SERIES, "drug_class, ndc, state")}),
    pairs AS (
        SELECT state, a.ndc AS opioid_ndc, b.ndc AS nonopioid_ndc, {PEARSON} AS corr
        FROM shapes a JOIN shapes b USING (state)
        WHERE a.drug_class = 'opioid' AND b.drug_class = 'nonopioid' AND a.ndc <> b.ndc
    )
    SELECT *, count(*) OVER (PARTITION BY state, opioid_ndc) AS candidates FROM pairs
    QUALIFY row_number() OVER (
        PARTITION BY state, opioid_ndc ORDER BY round(corr, 9), nonopioid_ndc
    ) = 1
"""

_PAIRS_WITHIN_CLASS = f"""
    WITH shapes AS ({_nonconstant_shapes_sql(NATIONAL_SERIES, "drug_class, ndc")})
    SELECT drug_class, a.ndc, b.ndc AS neighbor_ndc, {PEARSON} AS corr
    FROM shapes a JOIN shapes b USING (drug_class) WHERE a.ndc <> b.ndc
"""

NEAREST_TREND_NEIGHBORS = f"""
    SELECT drug_class, ndc,
        row_number() OVER (
            PARTITION BY drug_class, ndc ORDER BY round(corr, 9) DESC, neighbor_ndc
        )::INT AS rank,
        neighbor_ndc, corr
    FROM ({_PAIRS_WITHIN_CLASS}) QUALIFY rank <= 10
"""

COMOVING_DRUG_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM ({_PAIRS_WITHIN_CLASS}) WHERE corr > 0.95),
    reached AS (
        SELECT DISTINCT drug_class, ndc, ndc AS origin FROM ({NATIONAL_SERIES})
        UNION
        SELECT drug_class, neighbor_ndc, origin FROM reached JOIN links USING (drug_class, ndc)
        WHERE origin < neighbor_ndc
    )
    SELECT *, count(*) OVER (PARTITION BY drug_class, group_ndc) AS group_size
    FROM (SELECT drug_class, ndc, min(origin) AS group_ndc FROM reached GROUP BY ALL)
"""
