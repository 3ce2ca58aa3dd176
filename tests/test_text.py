import csv
import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from rxtrends.functions import drug_codes, text
from rxtrends.functions.drug_codes import LEGACY, LEGACY_HYPHENS, PADDED
from rxtrends.sources.lines import csv_error_reason, split_fields, add_csv_outline


@pytest.fixture
def apply(table):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def apply_column_fn(column_fn, inputs):
        df = table("text string", [(value,) for value in inputs])
        return dict(df.select("text", column_fn(col("text"))).collect())

    return apply_column_fn


def test_to_number_parses_only_finite_decimals(apply):
    valid = {
        "-4": -4,
        " .5 ": 0.5,
        "1.2E3": 1200,
        "+5.": 5,
        "007": 7,
        "1" + "0" * 305: 1e305,
    }
    invalid = [
        "",
        " ",
        ".",
        "1,250.00",
        "NaN",
        "inf",
        "5d",
        "0x1p3",
        "1e999",
        "9" * 400,
        "3\n",
        "\t3",
        None,
    ]
    assert apply(text.to_number, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_to_calendar_day_parses_only_valid_dates_in_exact_format(apply):
    invalid = [
        "02/29/2015",
        "2/1/2015",
        "20150201",
        "01/01/0000",
        "02/01/2015 ",
        "N/A",
        None,
    ]
    expected = {"02/29/2016": date(2016, 2, 29)} | dict.fromkeys(invalid)
    assert apply(text.to_calendar_day, expected) == expected


def test_blank_to_null_replaces_blanks_and_preserves_other_text(apply):
    expected = {"": None, " \u00a0": None, "N/A": None, "n/a": "n/a", " a ": " a "}
    assert apply(text.blank_to_null, expected) == expected


def test_all_short_lines_are_validated_and_parsed_as_strict_csv(table):
    lines = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    lines += ["".join(chars) for chars in product(' ,"\\#', repeat=5)]
    lines += ['"' + 'x""' * 50_000 + '",b', "\ufeffa,b\r", "\0a,b"]
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    expected = {
        line: tuple(
            value or None for value in next(csv.reader([line.replace("\r", "?")]))
        )
        for line in lines
        if re.fullmatch(f"{field_pattern},{field_pattern}", line)
    }
    lines_df = add_csv_outline(table("line string", [(line,) for line in lines]))
    parsed_rows = split_fields(
        lines_df.filter(csv_error_reason(2).isNull()), ["a", "b"], ["line"]
    ).collect()
    assert {
        line: (a, b and b.replace("\r", "?")) for line, a, b in parsed_rows
    } == expected


@pytest.mark.parametrize(
    "key_rule, expected",
    [
        (
            PADDED,
            {
                "406035705": "00406035705",
                "0": "00000000000",
                "": None,
                "1 ": None,
                "1" * 12: None,
            },
        ),
        (
            LEGACY,
            {"00406035705": "406035705", "000": "0", "00x": "x", "": "", None: None},
        ),
    ],
)
def test_ndc_from_code_normalizes_unsegmented_codes(apply, key_rule, expected):
    assert (
        apply(lambda code: drug_codes.ndc_from_code(code, key_rule), expected)
        == expected
    )


@pytest.mark.parametrize(
    "key_rule, expected",
    [(PADDED, "00123004500"), (LEGACY, "123450"), (LEGACY_HYPHENS, "123-45-0")],
)
def test_ndc_from_segments_requires_all_segments(apply, key_rule, expected):
    def build_ndc(package_col):
        return drug_codes.ndc_from_segments(
            [lit("0123"), lit("045"), package_col], key_rule
        )

    assert apply(build_ndc, ["00", None]) == {"00": expected, None: None}


@pytest.mark.parametrize(
    "key_rule, expected",
    [
        (
            PADDED,
            {
                "123-45-6": "00123004506",
                "1-2": None,
                "1-2-3-4": None,
                "1--3": None,
                "1-2-345": None,
            },
        ),
        (LEGACY, {'"0123-4567-01"': "0123456701"}),
        (LEGACY_HYPHENS, {'"0123-4567-01"': "0123-4567-01"}),
    ],
)
def test_ndc_from_package_code_applies_key_rule(apply, key_rule, expected):
    actual = apply(
        lambda code: drug_codes.ndc_from_package_code(code, key_rule), expected
    )
    assert actual == expected
