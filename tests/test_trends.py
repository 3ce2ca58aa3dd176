"""End-to-end tests from raw reports to series, using synthetic data with hand-computed totals."""

import pytest

from rxtrends.arguments import InvalidArgument
from rxtrends.operators import catalogs
from rxtrends.plans import breakdowns, states, trends
from rxtrends.streaming.reports import stream_annual_totals
from tests import made_up
from tests.comparison import assert_same_rows, read_lines, collect_sorted_rows
from tests.made_up import make_report

PLAIN = "12345067890"
ZERO_LED = "00123456701"
UNLISTED = "99999011111"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    reports = [
        make_report(PLAIN, "CO", 2001, 10.5),
        make_report(PLAIN, "CO", 2001, 4.5),
        make_report(PLAIN, "CO", 2002, 5),
        make_report(PLAIN, "NY", 2003, 20),
        make_report(PLAIN, "NY", 2003, 10, flag=None),
        make_report(PLAIN, "NY", 2003, 50, flag="true"),
        make_report(PLAIN, "NY", 2003, "abc"),
        make_report(PLAIN, "XX", 2003, 99),
        make_report(PLAIN, "CO", 2004, 3),
        make_report(ZERO_LED, "CO", 2001, 7),
        make_report(UNLISTED, "CO", 2001, 2),
    ]
    package_codes = ["12345-678-90", "12345-678-90", "0123-4567-01"]
    tables = {
        "utilization": reports,
        "opioid_catalog": [{"ndc": UNLISTED}],
        "product_catalog": [{"ndc_package_code": code} for code in package_codes],
        "state_population": [{"state": "CO", "y2001": 10, "y2004": 13}],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("by_hand"), tables)


def _run_three_year_trends(spark, data_dir, grain, output_path=None, **options):
    output_dir = output_path and str(output_path)
    return trends.drug_trends(
        spark,
        data_dir,
        "nonopioid",
        grain,
        output_dir,
        first_year=2001,
        last_year=2003,
        **options,
    )


def test_writes_state_series_and_annual_totals(spark, data_dir, tmp_path):
    _run_three_year_trends(spark, data_dir, "state", tmp_path)
    assert read_lines(
        tmp_path / "state_series/drug_class=nonopioid/start_year=2001"
    ) == [
        f"{ZERO_LED},CO,7.0,0.0,0.0",
        f"{PLAIN},CO,15.0,5.0,0.0",
        f"{PLAIN},NY,0.0,0.0,30.0",
    ]
    assert sorted(read_lines(tmp_path / "annual")) == [
        f"{ZERO_LED},CO,2001,7.0",
        f"{PLAIN},CO,2001,15.0",
        f"{PLAIN},CO,2002,5.0",
        f"{PLAIN},CO,2004,3.0",
        f"{PLAIN},NY,2003,30.0",
    ]


@pytest.mark.parametrize(
    "key_rule, key", [("legacy", "1234567890"), ("legacy_hyphens", "12345-678-90")]
)
def test_legacy_key_rules_miss_leading_zero_codes_and_rerun_overwrites_output(
    spark, data_dir, tmp_path, key_rule, key
):
    _run_three_year_trends(spark, data_dir, "national", tmp_path)
    _run_three_year_trends(spark, data_dir, "national", tmp_path, key_rule=key_rule)
    assert read_lines(tmp_path / "national_series") == [f"{key},15.0,5.0,30.0"]


@pytest.mark.parametrize(
    "job",
    [trends.legacy_key_trends, breakdowns.approx_units_quantiles, stream_annual_totals],
)
def test_results_are_unchanged_when_catalogs_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch, job
):
    expected = job(spark, odd_dir).toArrow()
    monkeypatch.setattr(catalogs, "BROADCAST_ENTRIES", 0)
    assert_same_rows(job(spark, odd_dir).toArrow(), expected)


def test_rebuilds_series_from_stored_annual_totals(spark, data_dir, tmp_path):
    expected = collect_sorted_rows(
        trends.nonopioid_state_trend(spark, data_dir, str(tmp_path))
    )
    annual_dir = f"{tmp_path}/annual/drug_class=nonopioid"
    assert (
        collect_sorted_rows(trends.trends_from_annual_files(spark, annual_dir, "state"))
        == expected
    )


def test_yearly_totals_include_placeholder_state_and_exclude_null_flags(
    spark, data_dir, tmp_path
):
    totals_df = trends.yearly_units_all_drugs(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(totals_df) == [
        (2001, 24, 24),
        (2002, 5, None),
        (2003, 119, 119),
        (2004, 3, 3),
    ]
    assert read_lines(tmp_path) == [
        "2001\t24.0",
        "2002\t5.0",
        "2003\t119.0",
        "2004\t3.0",
    ]


def test_writes_top_series_in_key_order(spark, data_dir, tmp_path):
    top_df = trends.top_state_trends(spark, data_dir, str(tmp_path), k=2).filter(
        "drug_class = 'nonopioid'"
    )
    assert set(collect_sorted_rows(top_df, "state", "rank", "total")) == {
        ("NY", 1, 30),
        ("CO", 2, 23),
    }
    lines = read_lines(tmp_path / "top_state_series/drug_class=nonopioid")
    assert [(line.split(",")[1], line.count(",")) for line in lines] == [
        ("CO", 28),
        ("NY", 28),
    ]


def test_growth_ratio_accepts_any_two_years(spark, data_dir):
    growth_df = states.state_growth_ratio(spark, data_dir, 2001, 2004)
    assert growth_df.columns[1:3] == ["units_2001", "units_2004"]
    assert collect_sorted_rows(growth_df) == [("CO", 24, 3, 3, -7, -5)]


@pytest.mark.parametrize(
    "job, arguments",
    [
        (trends.drug_trends, {"drug_class": "opiod", "grain": "state"}),
        (trends.drug_trends, {"drug_class": "opioid", "grain": "states"}),
        (
            trends.drug_trends,
            {"drug_class": "opioid", "grain": "state", "key_rule": "old"},
        ),
        (
            trends.drug_trends,
            {"drug_class": "opioid", "grain": "state", "last_year": 1900},
        ),
        (trends.top_national_trends, {"k": 0}),
        (trends.top_national_trends, {"k": 2.5}),
        (trends.top_national_trends, {"k": True}),
    ],
)
def test_rejects_invalid_arguments_before_writing_output(
    spark, data_dir, tmp_path, job, arguments
):
    with pytest.raises(InvalidArgument):
        job(spark, data_dir, output_dir=str(tmp_path), **arguments)
    assert not list(tmp_path.iterdir())


def test_rejects_output_dir_containing_unrelated_files(spark, data_dir, tmp_path):
    made_up.write_files(tmp_path, {"annual/part-0": ["precious"]})
    with pytest.raises(InvalidArgument, match="neither empty"):
        trends.annual_totals(spark, data_dir, str(tmp_path))
    assert read_lines(tmp_path) == ["precious"]
