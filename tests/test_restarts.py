"""Test that stateful jobs produce the same rows after failures, reruns and incremental loads."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException

from rxtrends.plans import ingest, ingest_sql, study, study_sql, updates, updates_sql
from rxtrends.sources import folders, keyed_table
from rxtrends.sources.keyed_table import KeyedTable
from rxtrends.streaming import corrections, corrections_sql, reports, reports_sql
from tests import made_up
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
)


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that injects a one-time failure for a folder matching a path substring.

    The failure is raised after the folder is written and, by default, before it is marked done.
    """

    def inject_failure(path_substring: str, after_commit: bool = False) -> None:
        original_mark_done = folders.mark_done

        def failing_mark_done(spark, folder, *version):
            if path_substring not in folder or after_commit:
                original_mark_done(spark, folder, *version)
            if path_substring in folder:
                monkeypatch.setattr(folders, "mark_done", original_mark_done)
                raise SimulatedFailure

        monkeypatch.setattr(folders, "mark_done", failing_mark_done)

    return inject_failure


def _list_part_files(folder) -> set:
    return set(folder.rglob("part-*"))


def test_keyed_table_keeps_latest_rows_across_failures_and_compaction(
    spark, table, tmp_path, stop_at, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 3)

    def upsert(value: int, label: str) -> None:
        updates_df = table("key int, value int", [(0, value), (value, value)])
        KeyedTable(spark, str(tmp_path), ["key"]).upsert(updates_df, label)

    stop_at("unfinished")
    with pytest.raises(SimulatedFailure):
        upsert(99, "unfinished")
    for i in range(1, 7):
        upsert(i, f"label{i}")
    upsert(77, "label1")
    stored_df = KeyedTable(spark, str(tmp_path), ["key"]).read()
    assert collect_sorted_rows(stored_df) == [(0, 6), *((i, i) for i in range(1, 7))]
    assert not any("label4" in path for path in stored_df.inputFiles())


@pytest.mark.parametrize(
    "job, sql, stop",
    [
        (updates.merge_restatements, updates_sql.MERGE_RESTATEMENTS, "1-upsert"),
        (
            updates.merge_catalog_supplement,
            updates_sql.MERGE_CATALOG_SUPPLEMENT,
            "0-snapshot",
        ),
        (
            updates.refresh_trends_after_restatements,
            updates_sql.REFRESH_TRENDS_AFTER_RESTATEMENTS,
            "opioid_series/00000002",
        ),
        (ingest.load_utilization_store, ingest_sql.LOAD_UTILIZATION_STORE, "/reports"),
    ],
    ids=["restatements", "supplement", "refresh", "store"],
)
def test_batch_jobs_resume_after_failure_and_are_idempotent(
    spark, odd_dir, tmp_path, stop_at, job, sql, stop
):
    stop_at(stop)
    with pytest.raises(SimulatedFailure):
        job(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            job(spark, odd_dir, str(tmp_path)).toArrow(), run_sql(sql, odd_dir)
        )


@pytest.mark.parametrize(
    "job, sql",
    [
        (updates.merge_restatements, updates_sql.MERGE_RESTATEMENTS),
        (updates.merge_catalog_supplement, updates_sql.MERGE_CATALOG_SUPPLEMENT),
        (
            updates.refresh_trends_after_restatements,
            updates_sql.REFRESH_TRENDS_AFTER_RESTATEMENTS,
        ),
        (ingest.load_utilization_store, ingest_sql.LOAD_UTILIZATION_STORE),
    ],
    ids=["restatements", "supplement", "refresh", "store"],
)
def test_stores_are_rebuilt_when_source_data_changes(spark, tmp_path, job, sql):
    data_dir = made_up.write_tables(tmp_path / "data", made_up.make_edge_case_tables())
    initial_count = job(spark, data_dir, f"{tmp_path}/out").count()
    new_rows = {
        "utilization": [
            made_up.make_report("00000000042", "AA", year, 5) for year in (1980, 2003)
        ],
        "opioid_catalog": [{"ndc": "42"}],
    }
    rebuilt = job(
        spark, made_up.write_tables(tmp_path / "data", new_rows), f"{tmp_path}/out"
    ).toArrow()
    assert len(rebuilt) > initial_count
    assert_same_rows(rebuilt, run_sql(sql, data_dir))


def test_fingerprint_detects_same_size_change_in_nested_file(spark, tmp_path):
    def write_and_fingerprint(line: str, mtime: int) -> str:
        made_up.write_files(tmp_path, {"deep/down/a.csv": [line]})
        os.utime(tmp_path / "deep/down/a.csv", (mtime, mtime))
        return folders.fingerprint(spark, [str(tmp_path)])

    assert (
        write_and_fingerprint("1", 10**9)
        == write_and_fingerprint("1", 10**9)
        != write_and_fingerprint("2", 10**9 + 1)
    )


def test_refresh_applies_late_restatements_for_processed_months(spark, tmp_path):
    tables = made_up.make_edge_case_tables()
    restatements = [
        row for row in tables["restatements"] if row["received_at"].month < 9
    ]
    for batch in (
        tables | {"restatements": restatements[::2]},
        {"restatements": restatements[1::2]},
    ):
        data_dir = made_up.write_tables(tmp_path / "data", batch)
        refreshed_df = updates.refresh_trends_after_restatements(
            spark, data_dir, f"{tmp_path}/out"
        )
    assert_same_rows(
        refreshed_df.toArrow(),
        run_sql(updates_sql.REFRESH_TRENDS_AFTER_RESTATEMENTS, data_dir),
    )


def test_reloading_a_year_overwrites_only_its_partition(spark, odd_dir, tmp_path):
    ingest.load_utilization_store(spark, odd_dir, str(tmp_path), reload_years=[])
    files_before = _list_part_files(tmp_path)
    ingest.load_utilization_store(spark, odd_dir, str(tmp_path), reload_years=[2003])
    assert {path.parent.name for path in files_before ^ _list_part_files(tmp_path)} == {
        "year=2003"
    }


def test_only_years_limits_reload_to_given_partitions_after_source_change(
    spark, tmp_path
):
    data_dir = made_up.write_tables(tmp_path / "data", made_up.make_edge_case_tables())
    output_dir = tmp_path / "out"
    ingest.load_utilization_store(spark, data_dir, str(output_dir), reload_years=[])
    files_before = _list_part_files(output_dir)
    made_up.write_tables(
        tmp_path / "data", {"utilization": [made_up.make_report("7", "AA", 2003, 5)]}
    )
    result_df = ingest.load_utilization_store(
        spark, data_dir, str(output_dir), [], only_years=[2003]
    )
    assert {
        path.parent.name for path in files_before ^ _list_part_files(output_dir)
    } == {"year=2003"}
    assert_same_rows(
        result_df.toArrow(), run_sql(ingest_sql.LOAD_UTILIZATION_STORE, data_dir)
    )


def test_study_recomputes_only_incomplete_results_unless_input_changes(
    spark, tmp_path, stop_at
):
    data_dir = made_up.write_tables(tmp_path / "data", made_up.make_edge_case_tables())
    output_dir = tmp_path / "out"
    stop_at("top_state_trends")
    with pytest.raises(SimulatedFailure):
        study.full_study_run(spark, data_dir, str(output_dir))
    files_before = _list_part_files(output_dir)
    study.full_study_run(spark, data_dir, str(output_dir))
    assert {
        path.parent.name for path in files_before ^ _list_part_files(output_dir)
    } == {"top_state_trends"}

    late_report = made_up.make_report(made_up.OPIOID_NDCS[0], "AA", 2015, 5e6)
    made_up.write_tables(tmp_path / "data", {"utilization": [late_report]})
    study.full_study_run(spark, data_dir, str(output_dir))
    for job_name, sql in study_sql.STUDY_RESULTS.items():
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/{job_name}").toArrow(),
            run_sql(sql, data_dir),
        )


_STREAMING_JOBS = {
    "totals": (
        reports.stream_annual_totals,
        reports_sql.STREAM_ANNUAL_TOTALS,
        "utilization",
    ),
    "top": (reports.stream_top_drugs, reports_sql.STREAM_TOP_DRUGS, "utilization"),
    "ingest": (
        reports.stream_csv_ingest,
        reports_sql.STREAM_CSV_INGEST,
        "utilization_lines",
    ),
    "latest": (
        corrections.stream_latest_restatements,
        corrections_sql.STREAM_LATEST_RESTATEMENTS,
        "restatements",
    ),
    "activity": (
        corrections.stream_restatement_activity,
        corrections_sql.STREAM_RESTATEMENT_ACTIVITY,
        "restatements",
    ),
}


@pytest.mark.parametrize(
    "job, sql, source", _STREAMING_JOBS.values(), ids=_STREAMING_JOBS
)
def test_streams_process_new_files_across_restarts(spark, tmp_path, job, sql, source):
    tables = made_up.make_edge_case_tables()
    rows = tables.pop(source)
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    for new_files in ([rows[0::3], rows[1::3]], [rows[2::3]], []):
        for file_rows in new_files:
            made_up.write_tables(tmp_path / "data", {source: file_rows})
        result_df = job(spark, data_dir, f"{tmp_path}/out", files_per_batch=1)
        assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


@pytest.mark.parametrize(
    "folder, marked", [("table/", False), ("table/", True), ("ranking/", False)]
)
def test_stream_does_not_double_count_after_mid_batch_failure(
    spark, tmp_path, stop_at, folder, marked
):
    tables = made_up.make_edge_case_tables()
    made_up.write_tables(
        tmp_path / "data", {"utilization": tables["utilization"][:500]}
    )
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    stop_at(folder, marked)
    with pytest.raises(StreamingQueryException):
        reports.stream_top_drugs(spark, data_dir, f"{tmp_path}/out", files_per_batch=1)
    ranking_df = reports.stream_top_drugs(
        spark, data_dir, f"{tmp_path}/out", files_per_batch=1
    )
    assert_same_rows(
        ranking_df.toArrow(), run_sql(reports_sql.STREAM_TOP_DRUGS, data_dir)
    )
