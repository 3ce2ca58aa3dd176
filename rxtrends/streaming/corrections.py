"""Streaming jobs over the corrections feed, which contains late and duplicate messages."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_micros

from rxtrends.domain import REPORT_KEY
from rxtrends.functions.times import SECONDS_PER_DAY, utc_date
from rxtrends.operators.restatements import (
    WITHDRAWAL,
    get_latest_messages,
    filter_valid_messages,
)
from rxtrends.sources.folders import prepare_output_dir
from rxtrends.streaming.runner import upsert_streaming_aggregate, read_table_stream

_LATE_AFTER_MICROSECONDS = SECONDS_PER_DAY * 1_000_000


def stream_latest_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest valid message for each report key into ``latest_restatements``."""
    messages = read_table_stream(spark, data_dir, "restatements", files_per_batch)
    folder = f"{prepare_output_dir(spark, output_dir)}/latest_restatements"
    return upsert_streaming_aggregate(
        get_latest_messages(filter_valid_messages(messages)), folder, REPORT_KEY
    )


def stream_restatement_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count messages, withdrawals and late arrivals per state and day in ``restatement_activity``.

    Messages are deduplicated with no time bound, so the state store retains every id seen.
    """
    messages = read_table_stream(spark, data_dir, "restatements", files_per_batch)
    delay_micros = unix_micros("received_at") - unix_micros("submitted_at")
    activity = (
        messages.select(
            "restatement_id", "state", "change_type", "submitted_at", "received_at"
        )
        .transform(_deduplicate_before_shuffle)
        .dropDuplicates(["restatement_id"])
        .groupBy("state", utc_date(col("submitted_at")).alias("submitted_on"))
        .agg(
            count("*").alias("messages"),
            count_if(col("change_type") == WITHDRAWAL).alias("withdrawals"),
            count_if(delay_micros > _LATE_AFTER_MICROSECONDS).alias("late_messages"),
        )
    )
    folder = f"{prepare_output_dir(spark, output_dir)}/restatement_activity"
    return upsert_streaming_aggregate(activity, folder, ["state", "submitted_on"])


def _deduplicate_before_shuffle(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch to reduce shuffle skew.

    On a stream, Spark would otherwise send every copy of a row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)
