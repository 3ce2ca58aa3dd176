"""Readers and writers for the delimited text output formats. Writers overwrite earlier output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nanvl,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from rxtrends.operators.series import unpivot_year_columns, find_year_columns
from rxtrends.sources.schemas import to_ddl

ANNUAL_COLUMNS = {"ndc": "string", "state": "string", "year": "int", "units": "double"}

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
UNDEFINED = "NaN"
BY_FOLDER = ["folder"]
# Limit files to tens of megabytes, because CSV files with quoted line breaks are not splittable.
LINES_IN_A_FILE = 2_000_000
# Uncompressed, this many pairs take nearly half a gigabyte.
MOST_PLAIN_PAIRS = 10_000_000
# In the digits of correlation coefficients, short random matches take more bits than literals. The
# FILTERED strategy skips such matches at level 4 and above. Levels above 5 only add CPU time.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "FIVE",
    "zlib.compress.strategy": "FILTERED",
}


def write_csv(
    rows: DataFrame, path: str, by: Sequence[str] = (), optional: Sequence[str] = ()
) -> None:
    """Write headerless CSV, partitioned by the ``by`` columns."""
    line = to_csv_line(rows.drop(*by).schema if by else rows.schema, optional)
    write_lines(rows.select(*by, line.alias("line")), path, by)


def to_csv_line(columns: StructType, optional: Sequence[str] = ()) -> Column:
    """Serialize the given columns as one CSV line.

    Arrays of any length are expanded to one field per element, which Spark's CSV writer cannot do.
    A null double is written as NaN, and a null in an ``optional`` column is omitted from the line.
    """
    fields = [
        (
            _format_csv_field(field)
            if field.name in optional
            else coalesce(_format_csv_field(field), lit(""))
        )
        for field in columns
    ]
    return concat_ws(",", *fields)


def write_lines(lines_df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write the single non-partition column verbatim as text, partitioned by ``by``."""
    create_overwrite_writer(lines_df, by).text(path)


def write_pair_lines(lines_df: DataFrame, path: str, num_pairs: int) -> None:
    """Write all-pairs correlation lines, gzipped if ``num_pairs`` exceeds ``MOST_PLAIN_PAIRS``."""
    create_overwrite_writer(lines_df).options(
        **(_GZIP if num_pairs > MOST_PLAIN_PAIRS else {})
    ).text(path)


def write_matrices(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write each group's ``build_matrix_rows`` output as CSV part files, ordered by file name.

    The first part file starts with a header of target labels. The labels are kept as values,
    because case-insensitive column names such as ``KA`` and ``ka`` would collide.
    """
    header = concat(
        lit("source,"), array_join(transform("targets", _quote_if_needed), ",")
    )
    line = concat_ws(
        ",", _quote_if_needed(col("source")), _join_array_values(col("corrs"))
    )
    write_lines(
        rows.orderBy(*by, "source").select(*by, concat_ws("\n", header, line)), path, by
    )


def write_csv_with_header(rows: DataFrame, path: str) -> None:
    create_overwrite_writer(rows).options(**_DIALECT).csv(path, header=True)


def write_keyed_tsv(
    rows: DataFrame, keys: Sequence[str], value: str, path: str, by: Sequence[str] = ()
) -> None:
    """Write a two-column TSV of comma-joined keys and a value."""
    keyed_df = rows.select(*by, concat_ws(",", *keys).alias("key"), value)
    create_overwrite_writer(keyed_df, by).options(**_DIALECT).csv(path, sep="\t")


def scan_keyed_tsv(
    spark: SparkSession,
    path: str,
    keys: Mapping[str, str],
    value: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Read :func:`write_keyed_tsv` output, given the key types. The last key may contain commas."""
    schema = to_ddl({"key": "string", value: "double"} | dict.fromkeys(by, "string"))
    key_parts = split("key", ",", len(keys))
    key_columns = [
        key_parts[i].cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(keys.items())
    ]
    return _read_csv(spark, path, schema, sep="\t", multiLine=True).select(
        *by, *key_columns, value
    )


def scan_annual(
    spark: SparkSession, path: str, by: Sequence[str] = (), multi_line: bool = False
) -> DataFrame:
    """Read annual totals. ``multi_line`` allows quoted line breaks but makes files unsplittable."""
    schema = to_ddl(ANNUAL_COLUMNS | dict.fromkeys(by, "string"))
    annual_df = _read_csv(spark, path, schema, multiLine=multi_line)
    return annual_df.fillna({"state": ""}).select(*by, *ANNUAL_COLUMNS)


def scan_pairs(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Recursively read correlation files into left key, right key and ``corr`` columns.

    Lines may have a trailing tab. NaN is converted to null.
    """
    key_columns = [prefix + key for prefix in ("left_", "right_") for key in keys]
    schema = to_ddl(dict.fromkeys([*key_columns, "corr"], "string"))
    pairs_df = _read_csv(spark, path, schema, recursiveFileLookup=True)
    corr = nanvl(col("corr").cast("double"), lit(None))
    return pairs_df.fillna("", key_columns).withColumn("corr", corr)


def scan_year_table(spark: SparkSession, path: str, kind: str = "double") -> DataFrame:
    """Read a wide CSV with a header, naming year columns ``y<year>``. Other columns stay strings."""
    df = _read_csv(spark, path, None, header=True, enforceSchema=False)
    year_columns = find_year_columns(df)
    typed_columns = [
        df[name].try_cast(kind).alias(f"y{year}") for year, name in year_columns.items()
    ]
    return df.select(
        *(name for name in df.columns if name not in year_columns.values()),
        *typed_columns,
    )


def scan_year_columns(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    value: str = "units",
    kind: str = "double",
) -> DataFrame:
    """Read a wide CSV with a header and unpivot its year columns to one row per key and year."""
    return unpivot_year_columns(scan_year_table(spark, path, kind), keys, value)


def create_overwrite_writer(rows: DataFrame, by: Sequence[str] = ()) -> DataFrameWriter:
    """Create an overwrite writer, with dynamic partition overwrite if partitioned by input folder."""
    overwrite_mode = "dynamic" if list(by[:1]) == BY_FOLDER else "static"
    options = {
        "partitionOverwriteMode": overwrite_mode,
        "maxRecordsPerFile": LINES_IN_A_FILE,
    }
    return rows.write.mode("overwrite").options(**options).partitionBy(*by)


def _read_csv(
    spark: SparkSession, path: str, schema: str | None, **options: object
) -> DataFrame:
    return spark.read.options(**_DIALECT, **options, mode="FAILFAST").csv(path, schema)


def _format_csv_field(field: StructField) -> Column:
    value = col(field.name)
    match field.dataType:
        case ArrayType():
            return _join_array_values(value)
        case DoubleType():
            return coalesce(value.cast("string"), lit(UNDEFINED))
        case StringType():
            return _quote_if_needed(value)
        case _:
            return value.cast("string")


def _join_array_values(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",", UNDEFINED)


def _quote_if_needed(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    has_newline = text.contains("\n") | text.contains("\r")
    return when(
        text.contains('"') | text.contains(",") | has_newline, quoted
    ).otherwise(text)
