"""Test that large all-pairs outputs are compressed without data loss, using synthetic series."""

import gzip
from itertools import pairwise, product

import numpy as np
import pytest

from rxtrends.operators import correlation
from rxtrends.operators.correlation import correlate, count_pairs
from tests.comparison import collect_sorted_rows
from tests.made_up import write_files


@pytest.fixture
def archive_dir(tmp_path) -> str:
    """Create four directories of 30 series each; the first series in each is all zeros."""
    rng = np.random.default_rng(3)

    def make_lines(state_prefix: str) -> list[str]:
        values = rng.integers(1, 999, (30, 9)) * np.arange(30)[:, None]
        return [
            f"{n:011d},{state_prefix}{','.join(map(str, row))}"
            for n, row in enumerate(values)
        ]

    files = {
        f"{drug_class}_{grain}/part-0": make_lines(state_prefix)
        for drug_class in ("opioid", "nonopioid")
        for grain, state_prefix in (("national", ""), ("state", "CO,"))
    }
    return write_files(tmp_path / "in", files)


def _make_random_series_lines(count: int, state_prefix: str = "") -> list[str]:
    rng = np.random.default_rng(count)
    ndcs = rng.integers(10**10, 10**11, count)
    values = rng.integers(1, 999, (count, 9))
    return [
        f"{ndc},{state_prefix}{','.join(map(str, row))}"
        for ndc, row in zip(ndcs, values)
    ]


def _get_output_size_bytes(output_dir) -> int:
    return sum(part_file.stat().st_size for part_file in output_dir.rglob("part-*"))


def test_count_pairs_counts_only_series_with_matching_year_range(series_of):
    left_df = series_of({"a": [1, 2], "b": [3, 3], "c": [1, 2, 4]})
    for input_dfs, expected_count in (
        ([left_df], 5),
        ([left_df, series_of({"d": [2, 1], "e": [7]})], 2),
    ):
        assert (
            count_pairs(*input_dfs) == correlate(*input_dfs).count() == expected_count
        )
    assert count_pairs(left_df, series_of({})) == 0


def test_block_size_grows_to_limit_before_replication_increases(
    spark, series_of, monkeypatch
):
    monkeypatch.setattr(correlation, "PAIR_BLOCK_ROWS", 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    values = np.random.default_rng(2).gamma(1, 100, (256, 9))

    def make_series(count: int):
        return series_of({f"{n:03d}": row for n, row in enumerate(values[:count])})

    def get_replication_factor(count: int) -> float:
        return (
            correlation._build_tiles(
                [correlation.to_shapes(make_series(count))], []
            ).left.count()
            / count
        )

    assert [get_replication_factor(count) for count in (16, 128, 256)] == [8, 8, 16]
    pairs = collect_sorted_rows(correlate(make_series(256), make_series(100)))
    assert [(int(a), int(b)) for a, b, _ in pairs] == list(
        product(range(256), range(100))
    )
    expected = np.corrcoef(values)[:, :100].ravel()
    np.testing.assert_allclose([corr for *_, corr in pairs], expected, atol=1e-12)


def test_single_input_correlation_emits_symmetric_pairs_consecutively(
    table, monkeypatch
):
    monkeypatch.setattr(correlation, "PAIR_BLOCK_ROWS", 6)
    values = np.random.default_rng(4).gamma(1, 100, (60, 9))
    rows = [("many", f"{n:02d}", 2001, list(row)) for n, row in enumerate(values)]
    rows += [
        rows[0],
        ("many", None, 2001, list(values[1])),
        ("many", "flat", 2001, [1.0] * 9),
    ]
    rows += [("one", "alone", 2001, list(values[2]))]
    series_df = table(
        "folder string, ndc string, start_year int, units array<double>", rows
    )
    single_input_df = correlate(series_df, by=["folder"])
    two_input_df = correlate(series_df, series_df, by=["folder"])
    assert single_input_df.schema == two_input_df.schema and collect_sorted_rows(
        single_input_df
    ) == collect_sorted_rows(two_input_df)
    pairs = [(row.left_ndc, row.right_ndc) for row in single_input_df.collect()]
    assert len(pairs) == 63 * 63 + 1
    assert sum(
        pair == next_pair[::-1] for pair, next_pair in pairwise(pairs)
    ) > 0.4 * len(pairs)
