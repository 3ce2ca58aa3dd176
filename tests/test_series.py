import pytest

from rxtrends.operators import series as ops
from rxtrends.operators.ranking import top_k
from tests.comparison import collect_sorted_rows


def test_pack_series_sums_units_zero_fills_gaps_and_ignores_out_of_range_years(table):
    rows = [
        ("a", 2001, 1),
        ("a", 2001, 2),
        ("a", 2003, -4),
        ("a", 2004, 9),
        ("b", 1990, 5),
    ]
    packed_df = ops.pack_series(
        table("ndc string, year int, units double", rows), ["ndc"], 2001, 2003
    )
    assert collect_sorted_rows(packed_df) == [
        ("a", 2001, [3, 0, -4]),
        ("b", 2001, [0, 0, 0]),
    ]


def test_unpivot_and_pack_round_trip(series_of):
    series = series_of({"a": [1.5, 0, 3], "b": [0, 0, 0]})
    repacked_df = ops.pack_series(ops.unpivot_series(series), ["ndc"], 2001, 2003)
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(series)


def test_sums_align_values_by_year_over_common_year_range(table):
    rows = [
        ("CO", 2001, [1, 2]),
        ("CO", 2002, [10]),
        ("CO", 2005, [7]),
        ("NY", 2003, [4]),
    ]
    series = table("state string, start_year int, units array<double>", rows)
    by_state_df = ops.pack_observed_years(ops.sum_by_state(series), ["state"])
    assert collect_sorted_rows(by_state_df) == [
        ("CO", 2001, [1, 12, 0, 0, 7]),
        ("NY", 2001, [0, 0, 4, 0, 0]),
    ]
    assert collect_sorted_rows(ops.sum_national(series))[1] == ("national", 2002, 12, 2)


def test_yearly_mean_includes_zeros(series_of):
    means_df = ops.compute_yearly_mean(series_of({"a": [15, 5, 30], "b": [7, 0, 0]}))
    assert collect_sorted_rows(means_df) == [
        (2001, 2, 11),
        (2002, 2, 2.5),
        (2003, 2, 15),
    ]


def test_normalize_returns_percentages_or_nulls_for_zero_total(series_of):
    series = series_of({"a": [15, 5, 30], "b": [0.1, 0.2, -0.3], "c": [-1, -3, 0]})
    assert dict(collect_sorted_rows(ops.normalize(series), "ndc", "units")) == {
        "a": [30, 10, 60],
        "b": [None, None, None],
        "c": [25, 75, 0],
    }


@pytest.mark.parametrize(
    "years, expected",
    [
        ((1990, 2002), [("a", 2001, [1, 2])]),
        ((2003, 2010), [("a", 2003, [3])]),
        ((2004, 2010), []),
    ],
)
def test_slice_years_preserves_year_alignment(series_of, years, expected):
    assert (
        collect_sorted_rows(ops.slice_years(series_of({"a": [1, 2, 3]}), *years))
        == expected
    )


def test_life_cycle_uses_earliest_peak(series_of):
    life_cycle_df = ops.summarize_life_cycle(
        series_of({"a": [0, 5, -1, 5, 0], "b": [0, -2]})
    )
    assert collect_sorted_rows(life_cycle_df) == [
        ("a", 9, 2, 2002, 2004, 2002),
        ("b", -2, 0, None, None, None),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
@pytest.mark.parametrize("k", [1, 1200])
def test_top_k_breaks_ties_by_descending_key_regardless_of_partitioning(
    series_of, partitions, k
):
    units_by_ndc = {str(n): [0.1, 0.2] if n % 2 else [0.3, 0] for n in range(1500)}
    top_df = top_k(series_of(units_by_ndc).repartition(partitions), k)
    assert collect_sorted_rows(top_df, "rank", "ndc") == list(
        enumerate(sorted(units_by_ndc, reverse=True)[:k], 1)
    )
