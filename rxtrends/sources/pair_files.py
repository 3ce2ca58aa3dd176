"""Correlation files: unquoted lines of ``key,key,r`` or ``ndc,state,ndc,state,r``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    element_at,
    expr,
    size,
    split,
    substring_index,
    when,
)

from rxtrends.functions.text import to_number
from rxtrends.operators.frames import compute_once
from rxtrends.sources.delimited import UNDEFINED
from rxtrends.sources.lines import (
    ParsedLines,
    read_archive_lines,
    split_valid_and_rejected,
)

PAIR_LOCATION_COLUMNS = ("line_id", "folder", "file_name")


def read_pair_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read correlation files recursively as ``line_id``, ``folder``, ``file_name`` and ``line``."""
    lines = read_archive_lines(spark, path)
    return lines.withColumn("file_name", substring_index("file_name", "/", -1))


def parse_pair_lines(lines: DataFrame) -> ParsedLines:
    """Parse lines into ``source``, ``target`` and ``corr``, which is null for NaN.

    Trailing tabs are ignored. The two parts of a composite key are joined with a space.
    """
    fields = col("fields")
    field_count = size("fields")
    raw_corr = element_at("fields", -1)
    fields_df = compute_once(
        lines, fields=split(expr("trim(TRAILING '\t' FROM line)"), ",")
    )
    reason = (
        when(~field_count.isin(3, 5), "wrong_field_count")
        .when(array_contains(fields, ""), "empty_field")
        .when(col("corr").isNull() & (raw_corr != UNDEFINED), "bad_correlation")
    )
    accepted, rejected = split_valid_and_rejected(
        compute_once(fields_df, corr=to_number(raw_corr)), reason, PAIR_LOCATION_COLUMNS
    )

    def build_label(side: int) -> Column:
        key_count = when(field_count == 5, 2).otherwise(1)
        return array_join(F.slice(fields, 1 + side * key_count, key_count), " ")

    labels = build_label(0).alias("source"), build_label(1).alias("target")
    return ParsedLines(
        accepted.select(*PAIR_LOCATION_COLUMNS, "line", *labels, "corr"), rejected
    )
