"""DuckDB SQL equivalents of the jobs in :mod:`rxtrends.plans.study`."""

from rxtrends.plans import regression_sql, similarity_sql, states_sql, trends_sql

STUDY_RESULTS = {
    "opioid_national_trend": trends_sql.OPIOID_NATIONAL_TREND,
    "opioid_state_trend": trends_sql.OPIOID_STATE_TREND,
    "nonopioid_national_trend": trends_sql.NONOPIOID_NATIONAL_TREND,
    "nonopioid_state_trend": trends_sql.NONOPIOID_STATE_TREND,
    "top_national_trends": trends_sql.TOP_NATIONAL_TRENDS,
    "top_state_trends": trends_sql.TOP_STATE_TRENDS,
    "state_similarity": similarity_sql.STATE_SIMILARITY,
    "top_drug_similarity": similarity_sql.TOP_DRUG_SIMILARITY,
    "top_drug_state_similarity": similarity_sql.TOP_DRUG_STATE_SIMILARITY,
    "top_state_similarity": similarity_sql.TOP_STATE_SIMILARITY,
    "opposing_opioids": similarity_sql.OPPOSING_OPIOIDS,
    "mean_trend_regression": regression_sql.MEAN_TREND_REGRESSION,
    "state_growth_ratio": states_sql.STATE_GROWTH_RATIO,
}

FULL_STUDY_RUN = " UNION ALL ".join(
    f"SELECT '{job}' AS job, count(*) AS row_count FROM ({query})"
    for job, query in STUDY_RESULTS.items()
)
