"""Series files: headerless lines of ``ndc,v1,v2,...`` or ``ndc,state,v1,v2,...``.

Lines do not include their start year. Writers store it as a ``start_year=`` partition directory,
and the reader takes it from the path, falling back to the value supplied by the caller.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    regexp_extract,
    size,
    split,
    when,
)

from rxtrends.domain import FIRST_YEAR, NATIONAL, STATE
from rxtrends.functions.text import NUMBER_PATTERN, is_finite, is_number, is_full_match
from rxtrends.operators.frames import compute_once, columns_except
from rxtrends.operators.ranking import sort_by_key
from rxtrends.sources.delimited import UNDEFINED, write_csv
from rxtrends.sources.lines import (
    START_YEAR_PARTITION_PATTERN,
    ParsedLines,
    read_archive_lines,
    split_valid_and_rejected,
)

_SERIES_LOCATION_COLUMNS = ("line_id", "folder")


def read_series_lines(
    spark: SparkSession, path: str, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Read series files recursively as ``line_id``, ``folder``, ``start_year`` and ``line``."""
    partition_year = regexp_extract(
        "file_name", START_YEAR_PARTITION_PATTERN, 1
    ).try_cast("int")
    year = coalesce(partition_year, lit(start_year)).alias("start_year")
    return read_archive_lines(spark, path).select(
        *_SERIES_LOCATION_COLUMNS, year, "line"
    )


def scan_series(
    spark: SparkSession, path: str, start_year: int = FIRST_YEAR
) -> DataFrame:
    """Read series files recursively and return the valid series."""
    return parse_series_lines(read_series_lines(spark, path, start_year)).accepted


def parse_series_lines(
    lines: DataFrame,
    keep_line: bool = False,
    grain: str | None = None,
    keep_undefined: bool = False,
) -> ParsedLines:
    """Parse variable-length series, keyed by ``line_id``, ``folder``, ``ndc`` and ``state``.

    The second field is the state unless it is numeric. Trailing commas are ignored. With
    ``keep_line``, the raw ``line`` is retained. With ``grain``, lines at a different grain are
    rejected. With ``keep_undefined``, a line whose values are all NaN becomes a series of nulls.
    """
    trimmed_line = expr("trim(TRAILING ',' FROM line)")
    ndc, second_field, remainder = (
        get(split(trimmed_line, ",", 3), index) for index in range(3)
    )
    is_value = (
        is_number(second_field) | (second_field == UNDEFINED)
        if keep_undefined
        else is_number(second_field)
    )
    values = when(is_value, concat_ws(",", second_field, remainder)).otherwise(
        remainder
    )
    fields_df = compute_once(
        lines, ndc=ndc, state=when(~is_value, second_field), values=values
    )

    all_numeric = is_full_match(
        col("values"), f"{NUMBER_PATTERN}(?:,{NUMBER_PATTERN})*+"
    )
    units = when(all_numeric, split("values", ",").try_cast("array<double>"))
    if keep_undefined:
        nulls = array_repeat(lit(None).cast("double"), size(split("values", ",")))
        units = units.when(
            is_full_match(col("values"), f"{UNDEFINED}(?:,{UNDEFINED})*+"), nulls
        )
    all_finite = is_finite(array_min("units")) & is_finite(array_max("units"))
    reason = (
        when(col("ndc") == "", "no_key")
        .when(col("state") == "", "empty_state")
        .when(col("values").isNull(), "no_values")
        .when(col("units").isNull() | ~all_finite, "bad_value")
    )
    if grain == NATIONAL:
        reason = reason.when(col("state").isNotNull(), "has_state")
    elif grain == STATE:
        reason = reason.when(col("state").isNull(), "no_state")
    accepted, rejected = split_valid_and_rejected(
        compute_once(fields_df, units=units), reason, _SERIES_LOCATION_COLUMNS
    )
    columns = [
        *_SERIES_LOCATION_COLUMNS,
        *(["line"] if keep_line else []),
        "ndc",
        "state",
        "start_year",
        "units",
    ]
    return ParsedLines(accepted.select(*columns), rejected)


def write_series(
    series: DataFrame, path: str, keys: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Write series sorted lexicographically by key, partitioned by ``by`` and ``start_year``."""
    partition_columns = [*by, "start_year"]
    # Extra sort columns, such as the line id, spread a hot key across tasks to avoid skew.
    sorted_df = sort_by_key(
        series,
        [
            *partition_columns,
            *keys,
            *columns_except(series, *partition_columns, *keys, "units"),
        ],
    )
    write_csv(
        sorted_df.select(*partition_columns, *keys, "units"),
        path,
        partition_columns,
        optional=["state"],
    )
