"""Readers for the CSV files that list the drugs in each class.

The ``scan`` functions return entries with their raw codes, so any key rule can be applied. The
``parse`` functions validate and cast the entries, and report invalid lines as rejected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, substring_index, when

from rxtrends.functions import text
from rxtrends.functions.drug_codes import ndc_from_listed_code, ndc_from_package_code
from rxtrends.sources.lines import (
    LINE_LOCATION_COLUMNS,
    ParsedLines,
    csv_error_reason,
    get_outline_field,
    read_text,
    split_valid_and_rejected,
    split_fields,
    add_csv_outline,
)
from rxtrends.sources.schemas import OPIOID_COLUMNS, PRODUCT_COLUMNS

_OPIOID_NUMERIC_COLUMNS = ("strength_per_unit", "mme_factor")
_PRODUCT_TEXT_COLUMNS = (
    "proprietary_name",
    "strength",
    "dosage_form",
    "labeler_name",
    "substance_name",
    "package_description",
)
_PRODUCT_DATE_COLUMNS = ("start_marketing_date", "end_marketing_date")


def scan_opioid_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries from a folder of opioid lists."""
    entries = _scan(spark, path, OPIOID_COLUMNS, skipped_opioid_reason())
    return _cast_numeric_columns(entries).drop("file_name")


def scan_product_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of product lists as strings, deriving ``list_name`` from each file name."""
    list_name = substring_index(substring_index("file_name", "/", -1), ".", 1)
    entries = _scan(spark, path, PRODUCT_COLUMNS, skipped_product_reason())
    return entries.withColumn("list_name", list_name).drop("file_name")


def parse_opioid_lines(lines: DataFrame) -> ParsedLines:
    """Parse opioid lines into typed entries with normalized NDCs.

    The header is optional. If present, it is rejected because it has no valid code.
    """
    line = col("line")
    line_without_bom = when(col("line_no") == 1, text.strip_bom(line)).otherwise(line)
    ndc = ndc_from_listed_code(get_outline_field(OPIOID_COLUMNS, "ndc"))
    reason = csv_error_reason(len(OPIOID_COLUMNS)).when(ndc.isNull(), "bad_code")
    accepted, rejected = split_valid_and_rejected(
        add_csv_outline(lines.withColumn("line", line_without_bom)), reason
    )
    entries = _cast_numeric_columns(
        split_fields(accepted, OPIOID_COLUMNS, LINE_LOCATION_COLUMNS)
    )
    return ParsedLines(
        entries.withColumn("ndc", ndc_from_listed_code(col("ndc"))), rejected
    )


def parse_product_lines(lines: DataFrame) -> ParsedLines:
    """Parse product lines into entries with normalized NDCs, typed dates and nulls for blanks.

    The first line of every file is skipped as a header.
    """
    ndc = ndc_from_package_code(get_outline_field(PRODUCT_COLUMNS, "ndc_package_code"))
    reason = csv_error_reason(len(PRODUCT_COLUMNS)).when(ndc.isNull(), "bad_code")
    accepted, rejected = split_valid_and_rejected(
        add_csv_outline(lines.filter(col("line_no") != 1)), reason
    )
    entries = split_fields(accepted, PRODUCT_COLUMNS, LINE_LOCATION_COLUMNS).select(
        *LINE_LOCATION_COLUMNS,
        ndc_from_package_code(col("ndc_package_code")).alias("ndc"),
        *(text.blank_to_null(col(name)).alias(name) for name in _PRODUCT_TEXT_COLUMNS),
        *(
            text.to_calendar_day(col(name)).alias(name)
            for name in _PRODUCT_DATE_COLUMNS
        ),
    )
    return ParsedLines(entries, rejected)


def skipped_opioid_reason() -> Column:
    return _skip_reason(OPIOID_COLUMNS, "ndc")


def skipped_product_reason() -> Column:
    return _skip_reason(PRODUCT_COLUMNS, "ndc_package_code")


def _skip_reason(columns: Sequence[str], code_column: str) -> Column:
    """Return why a scan skips a line, based on its ``outline``. Extra fields are allowed."""
    is_header = lower(
        text.strip_bom(get_outline_field(columns, code_column))
    ).startswith("ndc")
    return csv_error_reason(len(columns), or_more=True).when(is_header, "header")


def _scan(
    spark: SparkSession, path: str, columns: Sequence[str], reason: Column
) -> DataFrame:
    lines = add_csv_outline(read_text(spark, path)).filter(reason.isNull())
    return split_fields(lines, columns, ["file_name"])


def _cast_numeric_columns(opioids: DataFrame) -> DataFrame:
    return opioids.withColumns(
        {name: text.to_number(col(name)) for name in _OPIOID_NUMERIC_COLUMNS}
    )
