"""Test jobs that are chained through series and pair files, using synthetic data."""

import pytest

from rxtrends.arguments import InvalidArgument
from rxtrends.plans import archive
from tests.comparison import read_lines, collect_sorted_rows
from tests.made_up import write_files


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_rerun_overwrites_only_output_for_same_input_even_when_empty(
    spark, tmp_path, out
):
    write_files(
        tmp_path, {"a:1/part-0": ["1,1,3", "bad"], "b/part-0": ["2,1,1", "worse"]}
    )
    for name in ("a:1", "b"):
        archive.normalize_series(spark, f"{tmp_path}/{name}", out)
    assert read_lines(f"{out}/normalized_series") == ["1,25.0,75.0", "2,50.0,50.0"]

    write_files(tmp_path, {"a:1/part-0": ["1,4"]})
    archive.normalize_series(spark, f"{tmp_path}/a:1", out, start_year=2011)
    assert read_lines(f"{out}/normalized_series") == ["1,100.0", "2,50.0,50.0"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/rejected/normalized_series"), "line"
    ) == [("worse",)]

    with pytest.raises(InvalidArgument, match="both the input and the result"):
        archive.normalize_series(spark, f"{out}/normalized_series", out)
    assert len(read_lines(f"{out}/normalized_series")) == 2
