"""Load job inputs from a data directory, where each is stored as a Parquet table or as raw files.

=========================== ================================== ========================
Input                       Table, ``<name>.parquet``          Raw file fallback
=========================== ================================== ========================
reports                     utilization, utilization_lines     ``reports/``
opioid list                 opioid_catalog, catalog_lines      ``opioid/``
product lists               product_catalog, catalog_lines     ``nonopioid/``
population                  state_population                   ``state_population.csv``
stored series               series_lines                       the directory itself
stored correlations         pair_lines                         the directory itself
corrections                 restatements
=========================== ================================== ========================
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from rxtrends.arguments import InvalidArgument, check_columns
from rxtrends.domain import FIRST_YEAR, NONOPIOID, OPIOID
from rxtrends.operators.series import unpivot_year_columns
from rxtrends.sources import folders, list_files
from rxtrends.sources.delimited import scan_year_table
from rxtrends.sources.lines import (
    read_numbered_lines,
    split_valid_and_rejected,
    add_csv_outline,
)
from rxtrends.sources.pair_files import read_pair_lines
from rxtrends.sources.report_files import scan_utilization, skipped_report_reason
from rxtrends.sources.schemas import TABLE_SCHEMAS
from rxtrends.sources.series_files import read_series_lines

LIST_TABLES = {OPIOID: "opioid_catalog", NONOPIOID: "product_catalog"}

# Maps each table name to the relative path of its raw files and their reader.
_RAW_FILE_SOURCES = {
    "utilization": ("reports", scan_utilization),
    "utilization_lines": ("reports", read_numbered_lines),
    "opioid_catalog": (OPIOID, list_files.scan_opioid_catalog),
    "product_catalog": (NONOPIOID, list_files.scan_product_catalog),
    "state_population": (
        "state_population.csv",
        partial(scan_year_table, kind="bigint"),
    ),
}
_SKIP_REASONS = {
    "utilization": skipped_report_reason,
    "opioid_catalog": list_files.skipped_opioid_reason,
    "product_catalog": list_files.skipped_product_reason,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def resolve_input_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the path of an input's Parquet table, falling back to its raw files."""
    candidate_paths = [get_table_path(data_dir, table_name)]
    if table_name in _RAW_FILE_SOURCES:
        candidate_paths.append(f"{data_dir}/{_RAW_FILE_SOURCES[table_name][0]}")
    for path in candidate_paths:
        if folders.exists(spark, path):
            return path
    raise InvalidArgument(f"there is no {' and no '.join(candidate_paths)}")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input by table name and conform it to that table's schema."""
    path = resolve_input_path(spark, data_dir, table_name)
    if path != get_table_path(data_dir, table_name):
        return _RAW_FILE_SOURCES[table_name][1](spark, path)
    df = spark.read.parquet(path)
    check_columns(path, df, TABLE_SCHEMAS[table_name])
    actual_types = dict(df.dtypes)
    casts = {
        c: col(c).cast(dtype)
        for c, dtype in TABLE_SCHEMAS[table_name].items()
        if actual_types[c] != dtype
    }
    return df.withColumns(casts) if casts else df


def compute_input_version(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Return a fingerprint that changes whenever any file of the given inputs changes."""
    return folders.fingerprint(
        spark, [resolve_input_path(spark, data_dir, name) for name in table_names]
    )


def record_skipped_lines(spark: SparkSession, data_dir: str, output_root: str) -> None:
    """Write the raw input lines that :func:`load` skips to ``skipped_lines/<input>``.

    Each record has a file name, a line number and a skip reason, which may be ``header``. Inputs
    stored as Parquet tables have no skipped lines.
    """
    for table_name, build_skip_reason in _SKIP_REASONS.items():
        raw_dir = _RAW_FILE_SOURCES[table_name][0]
        has_table = folders.exists(spark, get_table_path(data_dir, table_name))
        if not has_table and folders.exists(spark, f"{data_dir}/{raw_dir}"):
            lines_df = add_csv_outline(
                read_numbered_lines(spark, f"{data_dir}/{raw_dir}")
            )
            split_valid_and_rejected(lines_df, build_skip_reason()).set_aside(
                f"{output_root}/skipped_lines/{raw_dir}"
            )


def load_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load state populations with the columns ``state``, ``year`` and ``population``."""
    return unpivot_year_columns(
        load(spark, data_dir, "state_population"), ["state"], "population"
    )


def load_list_lines(spark: SparkSession, data_dir: str, drug_class: str) -> DataFrame:
    """Load the numbered lines of one drug class's list files."""
    if not folders.exists(spark, get_table_path(data_dir, "catalog_lines")):
        lines_df = read_numbered_lines(spark, f"{data_dir}/{drug_class}")
        return lines_df.withColumn(
            "file_name", concat(lit(f"{drug_class}/"), "file_name")
        )
    lines_df = load(spark, data_dir, "catalog_lines")
    return lines_df.filter(col("file_name").startswith(f"{drug_class}/"))


def load_series_lines(
    spark: SparkSession, data_dir: str, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Load stored series lines. ``start_year`` applies to files whose directory specifies none."""
    if not folders.exists(spark, get_table_path(data_dir, "series_lines")):
        return read_series_lines(spark, data_dir, start_year)
    return load(spark, data_dir, "series_lines")


def load_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of stored pairwise correlations."""
    if not folders.exists(spark, get_table_path(data_dir, "pair_lines")):
        return read_pair_lines(spark, data_dir)
    return load(spark, data_dir, "pair_lines")
