"""Apply corrected, withdrawn and late-arriving reports to the existing reports.

The ledger has one row for each report key ever seen. It records the message that last updated the
row and keeps withdrawn reports as tombstones with null ``units``, so out-of-order and duplicate
messages are safe to apply.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rxtrends.domain import PLACEHOLDER_STATE, REPORT_KEY
from rxtrends.functions.drug_codes import ndc_from_code
from rxtrends.functions.text import is_finite

UPDATE = "U"
WITHDRAWAL = "D"


def initialize_ledger(clean_reports: DataFrame) -> DataFrame:
    """Build the initial ledger from cleaned reports, dropping those with an incomplete key."""
    return (
        clean_reports.dropna(subset=["ndc", "quarter"])
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("units").alias("units"),
            lit(True).alias("in_base"),
            lit(None).cast("timestamp").alias("submitted_at"),
            lit(None).cast("long").alias("restatement_id"),
        )
    )


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Keep messages with a known change type and a complete report key, and pad their NDC."""
    is_valid = col("change_type").isin(UPDATE, WITHDRAWAL) & col("quarter").between(
        1, 4
    )
    return (
        feed.filter(is_valid)
        .withColumn("ndc", ndc_from_code(col("ndc")))
        .dropna(subset="ndc")
    )


def get_latest_messages(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest message per report key, breaking ties by highest id. Supports streaming."""
    payload_cols = ["change_type", "suppression_used", "units"]
    fields = [
        f"latest.{name}" for name in ("restatement_id", "submitted_at", *payload_cols)
    ]
    return (
        messages.groupBy(*by, *REPORT_KEY)
        .agg(
            F.max(struct("submitted_at", "restatement_id", *payload_cols)).alias(
                "latest"
            )
        )
        .select(*by, *REPORT_KEY, *fields)
    )


def compute_ledger_changes(ledger: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return the ledger rows to upsert, given one message per key. Stale messages are ignored.

    ``ledger`` only needs to contain the rows whose keys appear in the messages.
    """
    join_keys = list(REPORT_KEY)
    existing = ledger.select(*join_keys, "in_base", _version_key().alias("held"))
    is_valid_update = (
        (col("change_type") == UPDATE)
        & ~col("suppression_used").eqNullSafe(True)
        & (col("state") != PLACEHOLDER_STATE)
        & is_finite(col("units"))
    )
    return (
        latest_messages.join(existing, join_keys, "left")
        .filter(col("held.restatement_id").isNull() | (_version_key() > col("held")))
        .select(
            *join_keys,
            when(is_valid_update, col("units")).alias("units"),
            col("in_base").eqNullSafe(True).alias("in_base"),
            "submitted_at",
            "restatement_id",
        )
    )


def get_current_reports(ledger: DataFrame) -> DataFrame:
    """Return the active reports with their ``origin``: ``original``, ``restated`` or ``added``."""
    origin = (
        when(col("restatement_id").isNull(), "original")
        .when(col("in_base"), "restated")
        .otherwise("added")
    )
    active_reports = ledger.filter(col("units").isNotNull())
    return active_reports.select(
        *REPORT_KEY, "units", origin.alias("origin"), "restatement_id"
    )


def _version_key() -> Column:
    return struct("submitted_at", "restatement_id")
