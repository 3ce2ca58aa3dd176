"""Read text files as numbered lines and split them into accepted and rejected records."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from rxtrends.arguments import InvalidArgument
from rxtrends.functions.text import (
    parse_csv_fields,
    simplify_csv_line,
    get_csv_field,
    count_csv_fields,
)
from rxtrends.operators.frames import compute_once
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.sources import folders

LINE_LOCATION_COLUMNS = ("file_name", "line_no")
START_YEAR_PARTITION_PATTERN = r"(?:\A|/)start_year=([0-9]{1,4})(?=/)"

_FILE_NAME_PATTERN = r"/?[^/]*+\z"
_PARTITION_PREFIX_PATTERN = r"[^/=]*+="
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


class ParsedLines(NamedTuple):
    """Accepted typed rows, and rejected lines with their location, raw text and ``reason``."""

    accepted: DataFrame
    rejected: DataFrame

    def set_aside(self, path: str) -> DataFrame:
        """Quarantine the rejected lines as Parquet and return the accepted rows."""
        self.rejected.write.mode("overwrite").parquet(path)
        return self.accepted


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read files recursively as ``line``, relative ``file_name`` and ``split`` offset."""
    if not folders.exists(spark, path):
        raise InvalidArgument(f"{path} does not exist")
    # The metadata file path is a URI: a scheme, an optional authority and a URL-encoded path.
    prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{folders.get_folder_depth(spark, path)}}}/"
    relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    return spark.read.text(path, recursiveFileLookup=True).select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files recursively as ``file_name``, 1-based ``line_no`` and ``line``.

    Large files stay split across tasks and the text is not shuffled: a line's number is its
    position within its split plus the line count of the preceding splits.
    """
    lines = _read_with_ids(spark, path)
    line_count = count("*")
    preceding_count = (
        F.sum(line_count).over(Window.partitionBy("file_name").orderBy("split"))
        - line_count
    )
    offsets_df = lines.groupBy("file_name", "split").agg(
        (preceding_count + 1 - F.min("id")).alias("shift")
    )
    joined_df = SkewAwareLookup(offsets_df, ["file_name", "split"]).join(lines)
    return joined_df.select(
        "file_name", (col("id") + col("shift")).alias("line_no"), "line"
    )


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read result files recursively as ``line_id``, ``folder``, ``file_name`` and ``line``.

    ``folder`` is the file's subfolder, or the last component of ``path`` for top-level files.
    Partition directories such as ``drug_class=opioid`` contribute only their value, and
    ``start_year`` partitions are ignored.
    """
    subfolder = regexp_replace(
        "file_name",
        f"{START_YEAR_PARTITION_PATTERN}|{_FILE_NAME_PATTERN}|{_PARTITION_PREFIX_PATTERN}",
        "",
    )
    root_name = (
        re.sub(START_YEAR_PARTITION_PATTERN, "", f"{path}/")
        .rstrip("/")
        .rpartition("/")[2]
        .rpartition("=")[2]
    )
    folder = when(subfolder != "", subfolder).otherwise(root_name).alias("folder")
    lines = _read_with_ids(spark, path)
    return lines.select(col("id").alias("line_id"), folder, "file_name", "line")


def _read_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with an ``id`` that increases within each split and is stable across scans.

    Spark derives split sizes from the available executors. Pinning the minimum partition count for
    the session keeps the ids stable as executors are added or removed, without persisting the text.
    """
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    return read_text(spark, path).withColumn("id", monotonically_increasing_id())


def add_csv_outline(lines: DataFrame) -> DataFrame:
    """Add ``outline``, the simplified CSV line that :func:`csv_error_reason` validates."""
    return compute_once(lines, outline=simplify_csv_line(col("line")))


def csv_error_reason(field_count: Column | int, or_more: bool = False) -> Column:
    """Return why a line is not valid CSV with ``field_count`` fields, or null if it is valid.

    Callers can chain additional checks with ``when``.
    """
    outline = col("outline")
    actual_count = count_csv_fields(outline)
    return (
        when(col("line") == "", "empty_line")
        .when(outline.contains('"'), "bad_quotes")
        .when(
            actual_count < field_count if or_more else actual_count != field_count,
            "wrong_field_count",
        )
    )


def get_outline_field(columns: Sequence[str], name: str) -> Column:
    """Extract the named field from ``outline``, given the line's column order."""
    return get_csv_field(col("outline"), columns.index(name) + 1)


def split_valid_and_rejected(
    lines: DataFrame,
    reason: Column,
    location_columns: Sequence[str] = LINE_LOCATION_COLUMNS,
) -> ParsedLines:
    """Accept lines with a null ``reason`` unchanged and reject the rest."""
    rejected = lines.filter(reason.isNotNull()).select(
        *location_columns, "line", reason.alias("reason")
    )
    return ParsedLines(lines.filter(reason.isNull()), rejected)


def split_fields(
    lines: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse well-formed CSV lines into string columns, preceded by ``passthrough_columns``."""
    return compute_once(lines, fields=parse_csv_fields(col("line"), columns)).select(
        *passthrough_columns, "fields.*"
    )
