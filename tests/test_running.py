"""Tests for the CLI, the shared folder and the jobs' Spark query plans."""

import re
from pathlib import Path

import pytest

from rxtrends import cli
from rxtrends.arguments import InvalidArgument
from rxtrends.operators.ranking import top_k
from rxtrends.plans import archive, regression, states
from rxtrends.plans.inputs import load_series
from rxtrends.session import get_shared_folder
from rxtrends.sources.folders import prepare_output_dir
from rxtrends.sources.series_files import parse_series_lines, read_series_lines
from tests.comparison import get_query_plan, read_lines


def test_cli_runs_job_with_options(spark, small_dir, tmp_path):
    dir_options = ["--output-dir", str(tmp_path), "--result-dir", str(tmp_path)]
    assert cli.main(["top_national_trends", small_dir, "--k", "3", *dir_options]) == 0
    assert len(read_lines(tmp_path / "top_national_series")) == 6
    assert (
        spark.read.parquet(f"{tmp_path}/results/top_national_trends").count() == 6 * 27
    )


def test_cli_reports_invalid_arguments(spark, small_dir, tmp_path, capsys):
    options = ["--result-dir", str(tmp_path), "--classes", "opioid", "aspirin"]
    assert cli.main(["mean_trend_regression", small_dir, *options]) == 2
    assert "not 'aspirin'" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
    with pytest.raises(SystemExit, match="2"):
        cli.main(["top_national_trends", small_dir, "--k", "ten"])


def test_all_jobs_are_documented():
    jobs_doc = (Path(__file__).parent.parent / "JOBS.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(cli.JOBS)


def test_default_output_dirs_are_unique_and_under_shared_folder(spark):
    first_dir = prepare_output_dir(spark, None)
    second_dir = prepare_output_dir(spark, None)
    assert first_dir != second_dir and first_dir.startswith(get_shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InvalidArgument, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_series_for_both_drug_classes_use_one_pruned_scan_and_one_shuffle(
    spark, small_dir
):
    plan = get_query_plan(regression.drug_trend_diagnostics(spark, small_dir))
    [read_schema] = re.findall(
        r"utilization\.parquet\].*?ReadSchema: struct<(.*?)>", plan, re.DOTALL
    )
    assert read_schema.count(":") == 8
    assert plan.count("hashpartitioning") == 1
    assert "Python" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir):
    plan = get_query_plan(
        top_k(load_series(spark, small_dir, "state"), 10, ["drug_class"])
    )
    assert "row_number(), 10, Partial" in plan


def test_top_lines_scans_files_directly_and_limits_before_shuffle(spark, tmp_path):
    (tmp_path / "part-0").write_text("1,2,3\n")
    series = parse_series_lines(
        read_series_lines(spark, str(tmp_path)), keep_line=True
    ).accepted
    plan_details = get_query_plan(archive._select_top_lines(series, 10)).partition(
        "\n\n"
    )[2]
    assert "Scan text" in plan_details and "ExistingRDD" not in plan_details
    assert re.search(
        r"dense_rank\(.*, 10, Partial", plan_details
    ).start() < plan_details.index("Exchange")


def test_year_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(year,2015)" in get_query_plan(
        states.state_totals_captioned(spark, small_dir)
    )
