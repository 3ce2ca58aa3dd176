"""Read tables as streams and run streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rxtrends.arguments import InvalidArgument, check_positive_int
from rxtrends.sources.data_folder import resolve_input_path, get_table_path
from rxtrends.sources.keyed_table import KeyedTable
from rxtrends.sources.report_files import to_raw_reports
from rxtrends.sources.schemas import TABLE_SCHEMAS, to_ddl


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input from the data folder as a file stream with its declared schema.

    Reports may also arrive as CSV files. All other inputs must be Parquet tables.
    """
    path = resolve_input_path(spark, data_dir, name)
    # By default, the file source ignores files more than a week older than the newest one seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        check_positive_int("files_per_batch", files_per_batch)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path == get_table_path(data_dir, name):
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{path[:-1]}[{path[-1]}]"
        )
    if name != "utilization":
        raise InvalidArgument(
            f"a stream needs the table {get_table_path(data_dir, name)}"
        )
    return to_raw_reports(reader.text(path, recursiveFileLookup=True).toDF("line"))


def append_to_table(rows: DataFrame, folder: str) -> DataFrame:
    """Append a stream's new rows to ``<folder>/table`` exactly once and return the table."""
    _run_available_now(
        rows.writeStream.format("parquet").option("path", f"{folder}/table"), folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/table")


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    folder: str,
    key: Sequence[str],
    after_batch: Callable[[KeyedTable, str], None] | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows into ``<folder>/table`` and return the table.

    ``after_batch`` is called with the table and the batch label. After a restart, the last
    micro-batch may be replayed with the same label.
    """
    table = KeyedTable(
        aggregate_df.sparkSession, f"{folder}/table", key, aggregate_df.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if label in table.labels:
            # The batch is already committed, but must be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, label)
        if after_batch:
            after_batch(table, label)

    _run_available_now(
        aggregate_df.writeStream.outputMode("update").foreachBatch(write_batch), folder
    )
    return table.read()


def _run_available_now(writer: DataStreamWriter, folder: str) -> None:
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{folder}/progress"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
