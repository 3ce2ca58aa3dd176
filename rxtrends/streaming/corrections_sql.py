"""DuckDB reference queries for the final results of :mod:`rxtrends.streaming.corrections`."""

from rxtrends.plans.updates_sql import LATEST_MESSAGES

STREAM_LATEST_RESTATEMENTS = f"""
    SELECT * REPLACE (make_timestamp(epoch_us(submitted_at)) AS submitted_at)
    FROM ({LATEST_MESSAGES})
"""

STREAM_RESTATEMENT_ACTIVITY = """
    SELECT state, make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on,
        count(*) AS messages, count(*) FILTER (change_type = 'D') AS withdrawals,
        count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000)
            AS late_messages
    FROM (SELECT DISTINCT ON (restatement_id) * FROM restatements) GROUP BY ALL
"""
