"""Test jobs against directories of synthetic text files and check their output files."""

import gzip
import os

import pytest

from rxtrends.arguments import InvalidArgument
from rxtrends.plans import archive, audits, ingest, states, trends
from rxtrends.sources import delimited
from rxtrends.sources.data_folder import load
from rxtrends.sources.lines import read_numbered_lines
from rxtrends.sources.report_files import scan_utilization_by_header
from rxtrends.sources.schemas import REPORT_COLUMNS
from rxtrends.streaming.reports import stream_annual_totals
from tests import made_up
from tests.comparison import read_lines, collect_sorted_rows
from tests.made_up import (
    make_product_csv_line,
    make_report,
    make_report_csv_lines,
    write_files,
)


@pytest.fixture
def raw_dir(tmp_path) -> str:
    files = {
        "reports/2000.csv": make_report_csv_lines(
            [make_report("00000000007", "CO", 2000, 100)]
        ),
        "reports/late/2015.csv": [
            *make_report_csv_lines([make_report("00001000203", "CO", 2015, 500)]),
            "cut,off",
        ],
        "opioid/list.csv": ["\ufeff7,Alpha,5,1.5"],
        "nonopioid/beta.csv": [
            "\ufeff" + make_product_csv_line("NDC Package Code"),
            make_product_csv_line("1-2-3"),
        ],
        "state_population.csv": ["2015,state,2000", "30,CO,10"],
    }
    return write_files(tmp_path / "raw", files)


def test_lines_are_numbered_across_splits_subdirectories_and_gzip_files(
    spark, tmp_path
):
    files = {
        "a b/c+d%.csv": [f"line {n}" * (n % 4) for n in range(3000)],
        "top.csv": ["", "x"],
    }
    input_dir = write_files(tmp_path / "some folder", files)
    (tmp_path / "some folder/z.csv.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    expected = files | {"z.csv.gz": ["one", "two"]}
    assert collect_sorted_rows(read_numbered_lines(session, input_dir)) == [
        (
            name,
            line_no,
            line,
        )
        for name in sorted(expected)
        for line_no, line in enumerate(expected[name], 1)
    ]
    assert collect_sorted_rows(read_numbered_lines(spark, f"{input_dir}/top.csv"))[
        1
    ] == ("top.csv", 2, "x")


@pytest.mark.parametrize(
    "job",
    [
        ingest.read_utilization_by_position,
        ingest.read_utilization_by_header,
        ingest.read_opioid_list_files,
        ingest.read_product_list_files,
    ],
)
def test_raw_files_and_line_tables_produce_same_rows(spark, odd_dir, tmp_path, job):
    write_files(tmp_path / "reports", made_up.make_edge_case_report_files())
    input_dir = write_files(tmp_path, made_up.make_edge_case_drug_list_files())
    assert collect_sorted_rows(job(spark, input_dir)) == collect_sorted_rows(
        job(spark, odd_dir)
    )


def test_every_report_line_is_accepted_or_rejected_with_reason(
    spark, odd_dir, tmp_path
):
    accepted_df = ingest.read_utilization_by_header(spark, odd_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected/reports_by_header")
    lines_df = spark.read.parquet(f"{odd_dir}/utilization_lines.parquet").filter(
        "line_no > 1"
    )
    key_cols = "file_name", "line_no"
    assert sorted(
        collect_sorted_rows(accepted_df, *key_cols)
        + collect_sorted_rows(rejected_df, *key_cols)
    ) == collect_sorted_rows(lines_df, *key_cols)
    expected_reasons = {
        "bad_header",
        "empty_line",
        "bad_quotes",
        "wrong_field_count",
        "bad_year",
    }
    assert {row.reason for row in rejected_df.collect()} == expected_reasons


def test_dropped_reports_are_written_unchanged(spark, odd_dir, tmp_path):
    audits.cleaning_audit(spark, odd_dir, str(tmp_path))
    dropped_df = spark.read.parquet(f"{tmp_path}/dropped_reports").drop("outcome")
    remaining_df = spark.read.parquet(f"{odd_dir}/utilization.parquet").exceptAll(
        dropped_df
    )
    assert remaining_df.count() == ingest.clean_utilization(spark, odd_dir).count()


def test_jobs_run_on_raw_file_directory(spark, raw_dir):
    assert collect_sorted_rows(trends.annual_totals(spark, raw_dir)) == [
        ("nonopioid", "00001000203", "CO", 2015, 500),
        ("opioid", "00000000007", "CO", 2000, 100),
    ]
    assert collect_sorted_rows(states.state_growth_ratio(spark, raw_dir)) == [
        ("CO", 100, 500, 20, 20, 495)
    ]


def test_every_raw_line_is_loaded_or_recorded_as_skipped(spark, raw_dir, tmp_path):
    write_files(
        tmp_path / "raw", {"opioid/more.csv": ["NDC,a,b,c", "8,Beta,5,1,note", "9,Ga"]}
    )
    audits.cleaning_audit(spark, raw_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/skipped_lines/*").drop("line")
    ) == [
        ("2000.csv", 1, "header"),
        ("beta.csv", 1, "header"),
        ("late/2015.csv", 1, "header"),
        ("late/2015.csv", 3, "wrong_field_count"),
        ("more.csv", 1, "header"),
        ("more.csv", 3, "wrong_field_count"),
    ]
    loaded_dfs = [
        load(spark, raw_dir, name)
        for name in ("utilization", "opioid_catalog", "product_catalog")
    ]
    line_count = sum(
        len(path.read_text().splitlines()) for path in tmp_path.glob("raw/*/**/*.csv")
    )
    assert sum(df.count() for df in loaded_dfs) + 6 == line_count
    assert collect_sorted_rows(loaded_dfs[1], "ndc") == [("7",), ("8",)]


def test_stream_ingests_csv_files_regardless_of_modification_time(
    spark, raw_dir, tmp_path
):
    stream_annual_totals(spark, raw_dir, f"{tmp_path}/out")
    late_files = {
        "reports/old/2000.csv": make_report_csv_lines(
            [make_report("00000000007", "CO", 2000, 11)]
        )
    }
    os.utime(
        write_files(tmp_path / "raw", late_files) + "/reports/old/2000.csv", (1e9, 1e9)
    )
    totals_df = stream_annual_totals(spark, raw_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(totals_df, "year", "units", "reports") == [
        (2000, 111, 2),
        (2015, 500, 1),
    ]


def test_trends_from_separate_folders(spark, raw_dir, tmp_path):
    input_dirs = [f"{raw_dir}/{name}" for name in ("reports", "opioid", "nonopioid")]
    series_df = ingest.trends_from_folders(spark, *input_dirs, f"{tmp_path}/out")
    assert collect_sorted_rows(
        series_df.filter("units > 0"), "drug_class", "units"
    ) == [
        ("nonopioid", 500),
        ("opioid", 100),
    ]
    assert len(read_lines(tmp_path / "out/national_series")) == 2
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected/reports")
    assert collect_sorted_rows(rejected_df) == [
        ("late/2015.csv", 3, "cut,off", "wrong_field_count")
    ]


def test_scan_by_header_ignores_column_order(spark, tmp_path):
    reports = [make_report("00000000007", "CO", 2015, 4)]
    write_files(
        tmp_path,
        {
            "a.csv": make_report_csv_lines(reports),
            "b.csv": make_report_csv_lines(reports, REPORT_COLUMNS[::-1]),
        },
    )
    actual_df = scan_utilization_by_header(spark, str(tmp_path)).drop("file_name")
    assert (
        collect_sorted_rows(actual_df)
        == [(2, "FFSU", "CO", "00000000007", 2015, "1", "false", 4)] * 2
    )


def test_missing_inputs_and_columns_raise_invalid_argument(spark, tmp_path):
    with pytest.raises(InvalidArgument, match="there is no"):
        ingest.clean_utilization(spark, str(tmp_path))
    spark.range(1).write.parquet(f"{tmp_path}/utilization.parquet")
    with pytest.raises(InvalidArgument, match="lacks the columns"):
        ingest.load_utilization_store(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_national_lines_are_written_without_state_or_trailing_comma(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"part-0": ["9,1,3,", "10,0,0"]})
    output_dir = str(tmp_path / "out")
    archive.normalize_series(spark, input_dir, output_dir)
    archive.sum_series_national(spark, input_dir, output_dir)
    assert read_lines(f"{output_dir}/normalized_series") == [
        "10,NaN,NaN",
        "9,25.0,75.0",
    ]
    assert read_lines(f"{output_dir}/summed_national_series") == ["national,1.0,3.0"]


def test_invalid_series_lines_are_rejected_with_reason(spark, tmp_path):
    expected = {
        "": "no_key",
        "1,,2": "empty_state",
        "1,CO,": "no_values",
        "1,2,NaN": "bad_value",
    }
    input_dir = write_files(tmp_path / "in", {"part-0": [*expected, "1,2"]})
    assert archive.read_series_files(spark, input_dir, f"{tmp_path}/out").count() == 1
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected/series")
    assert dict(collect_sorted_rows(rejected_df, "line", "reason")) == expected


def test_non_splittable_output_respects_max_lines_per_file(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(delimited, "LINES_IN_A_FILE", 500)
    assert trends.annual_totals(spark, small_dir, str(tmp_path)).count() > 2_000
    assert (
        max(len(path.read_text().splitlines()) for path in tmp_path.rglob("part-*"))
        == 500
    )


def test_edge_case_keys_and_doubles_round_trip_through_csv_and_tsv(
    spark, table, tmp_path
):
    edge_case_states = ["", " A ", 'a,"b"', "line\nbreak", "tab\t", "back\\", "#"]
    annual_df = table(
        "ndc string, state string, year int, units double",
        [("007", s, 2001, 1e22 / 3) for s in edge_case_states],
    )
    delimited.write_csv(annual_df, f"{tmp_path}/csv")
    reloaded_df = delimited.scan_annual(spark, f"{tmp_path}/csv", multi_line=True)
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(annual_df)
    key_types = {"year": "int", "state": "string"}
    delimited.write_keyed_tsv(annual_df, list(key_types), "units", f"{tmp_path}/tsv")
    reloaded_df = delimited.scan_keyed_tsv(spark, f"{tmp_path}/tsv", key_types, "units")
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        annual_df, *key_types, "units"
    )
