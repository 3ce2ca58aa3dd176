"""Strict parsing of text fields. Invalid input yields null instead of raising an error."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    from_csv,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

# Stricter than Spark's cast, which also accepts "NaN", "5d" and hexadecimal text. All patterns here
# use possessive quantifiers to avoid backtracking and stack overflows on long fields.
NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"

# Fast path covering nearly all numbers. The digit limit guarantees a finite value without a cast.
_PLAIN_NUMBER_PATTERN = r"\d{1,300}+(?:\.\d*+)?+"

# Matches a quoted field delimited by commas or line boundaries. Group 1 captures the content if it
# does not require quoting.
_QUOTED_FIELD_PATTERN = r'"(?<![^,]")(?:([^",]*+)"|[^"]*+"(?:"[^"]*+")*+)(?![^,])'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this disallows a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_number(text: Column) -> Column:
    """Check for a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    is_general_number = is_full_match(text, NUMBER_PATTERN) & is_finite(
        text.try_cast("double")
    )
    return is_full_match(text, _PLAIN_NUMBER_PATTERN) | is_general_number


def to_number(text: Column) -> Column:
    return when(is_number(text), text.try_cast("double"))


def is_year(text: Column) -> Column:
    return is_full_match(text, "[0-9]{4}")


def to_quarter(text: Column) -> Column:
    return when(text.isin("1", "2", "3", "4"), text.try_cast("int"))


def to_calendar_day(text: Column) -> Column:
    """Parse a date in strict MM/dd/yyyy format, returning null if it is invalid."""
    iso = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return when(
        is_full_match(text, "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"), iso.try_cast("date")
    )


def blank_to_null(text: Column) -> Column:
    """Convert the missing-value markers used in product lists to null.

    These are N/A, empty strings, and strings of only spaces or non-breaking spaces.
    """
    return when(~is_full_match(text, "N/A|[ \u00a0]*+"), text)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_bom(line: Column) -> Column:
    return regexp_replace(line, "\\A\ufeff", "")


def simplify_csv_line(line: Column) -> Column:
    """Unquote the fields of a CSV line, blanking those that require quoting.

    In the result, every comma is a delimiter and any remaining quote is unclosed or misplaced. This
    is much cheaper to validate than parsed fields, and Spark's CSV parser would silently repair
    such malformed lines.
    """
    return regexp_replace(line, _QUOTED_FIELD_PATTERN, "$1")


def count_csv_fields(simplified: Column) -> Column:
    return octet_length(simplified) - octet_length(replace(simplified, lit(","))) + 1


def get_csv_field(simplified: Column, position: Column | int) -> Column:
    """Return a field of a simplified CSV line. ``position`` is 1-based and must be in range."""
    prefix = call_function("substring_index", simplified, lit(","), lit(position))
    return substring_index(prefix, ",", -1)


def parse_csv_fields(line: Column, names: Sequence[str]) -> Column:
    """Parse the leading fields of a well-formed CSV line into a struct of untrimmed strings.

    Empty fields become null.
    """
    return from_csv(
        line, ", ".join(f"{name} string" for name in names), {"escape": '"'}
    )
