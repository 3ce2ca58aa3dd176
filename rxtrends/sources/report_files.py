"""Read the yearly report CSV files by column position or by header name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    elt,
    greatest,
    least,
    lower,
    size,
    split,
    when,
)

from rxtrends.functions import text
from rxtrends.operators.cleaning import repair_swapped_columns
from rxtrends.operators.frames import compute_once
from rxtrends.operators.skew import SkewAwareLookup
from rxtrends.sources.lines import (
    LINE_LOCATION_COLUMNS,
    ParsedLines,
    csv_error_reason,
    get_outline_field,
    read_numbered_lines,
    read_text,
    split_valid_and_rejected,
    split_fields,
    add_csv_outline,
)
from rxtrends.sources.schemas import REPORT_COLUMNS, REPORT_HEADERS

NAMED_COLUMNS = (
    "utilization_type",
    "state",
    "ndc",
    "year",
    "quarter",
    "suppression_used",
    "units",
)


def scan_utilization(spark: SparkSession, path: str) -> DataFrame:
    """Read report files recursively as raw reports, in a single pass."""
    return to_raw_reports(read_text(spark, path))


def scan_utilization_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read typed reports recursively, taking each file's column order from its header."""
    return parse_by_header(read_numbered_lines(spark, path)).accepted


def to_raw_reports(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into 20 raw string columns by position. Supports streaming input.

    Swapped columns are not repaired. Lines with a :func:`skipped_report_reason` are dropped;
    ``skipped_lines`` reports them.
    """
    valid_lines = add_csv_outline(lines).filter(skipped_report_reason().isNull())
    return split_fields(valid_lines, REPORT_COLUMNS)


def skipped_report_reason() -> Column:
    """Return why a line is skipped: its ``outline`` is a header or not valid 20-field CSV."""
    is_header = (
        lower(get_outline_field(REPORT_COLUMNS, "state"))
        == REPORT_HEADERS["state"].lower()
    )
    return csv_error_reason(len(REPORT_COLUMNS)).when(is_header, "header")


def parse_by_position(lines: DataFrame) -> ParsedLines:
    """Skip each file's first line, then repair and cast the rest. Supports streaming input."""
    reason = _rejection_reason(
        len(REPORT_COLUMNS), get_outline_field(REPORT_COLUMNS, "year")
    )
    accepted, rejected = split_valid_and_rejected(
        add_csv_outline(lines.filter(col("line_no") != 1)), reason
    )
    reports = split_fields(accepted, REPORT_COLUMNS, LINE_LOCATION_COLUMNS)
    return ParsedLines(_cast_report_columns(repair_swapped_columns(reports)), rejected)


def parse_by_header(
    lines: DataFrame, columns: Sequence[str] = NAMED_COLUMNS
) -> ParsedLines:
    """Parse ``columns``, which must include ``year`` and ``units``, using each file's header.

    All lines of a file are rejected if its header is missing or lacks one of the columns.
    """
    layout_lookup = SkewAwareLookup(
        _parse_header_layouts(lines.filter(col("line_no") == 1), columns), ["file_name"]
    )
    data_lines = add_csv_outline(
        layout_lookup.join(lines.filter(col("line_no") != 1), "left")
    )
    field_count = col("width")
    year = text.get_csv_field(col("outline"), col("year_at"))
    reason = when(field_count.isNull(), "bad_header").otherwise(
        _rejection_reason(field_count, year)
    )
    accepted, rejected = split_valid_and_rejected(data_lines, reason)

    positions = [f"{name}_at" for name in columns]
    max_position = layout_lookup.table.agg(F.max(greatest(*positions))).first()[0] or 1
    fields = [f"field_{index}" for index in range(max_position)]
    reports = split_fields(
        accepted, fields, [*LINE_LOCATION_COLUMNS, *positions]
    ).select(
        *LINE_LOCATION_COLUMNS,
        *(
            elt(position, *fields).alias(name)
            for name, position in zip(columns, positions)
        ),
    )
    return ParsedLines(_cast_report_columns(reports), rejected)


def _parse_header_layouts(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each valid header's field count (``width``) and 1-based positions (``<name>_at``)."""
    header = text.ascii_lower(text.strip_bom(col("line")))
    outline = col("outline")
    header_names = split("outline", ",")
    positions = [
        array_position(header_names, REPORT_HEADERS[name].lower())
        .cast("int")
        .alias(f"{name}_at")
        for name in columns
    ]
    return (
        add_csv_outline(headers.withColumn("line", header))
        .filter(~outline.contains('"') & (least(*positions) > 0))
        .select("file_name", size(header_names).alias("width"), *positions)
    )


def _rejection_reason(field_count: Column | int, year: Column) -> Column:
    return csv_error_reason(field_count).when(~text.is_year(year), "bad_year")


def _cast_report_columns(reports: DataFrame) -> DataFrame:
    year = col("year").try_cast("int")
    units = text.to_number(col("units"))
    return compute_once(reports, year=year, units=units).select(*reports.columns)
