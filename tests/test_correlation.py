from itertools import product

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from rxtrends.arguments import InvalidArgument
from rxtrends.operators import correlation
from rxtrends.operators.correlation import correlate
from rxtrends.operators.matrices import correlation_matrix
from tests.comparison import collect_sorted_rows

_LABELED_CORR_SCHEMA = "source string, target string, corr double"


def test_correlate_returns_null_for_constant_series_and_skips_length_mismatches(
    series_of,
):
    right_df = series_of(
        {"falling": [3, 2, 1], "flat": [0.1, 0.1, 0.1], "short": [1, 2]}
    )
    pairs_df = correlate(series_of({"rising": [1, 2, 3]}), right_df)
    assert dict(collect_sorted_rows(pairs_df, "right_ndc", "corr")) == {
        "falling": pytest.approx(-1),
        "flat": None,
    }


def test_correlate_is_numerically_stable_at_extreme_magnitudes(series_of):
    offsets = [0, 1, 3, 2, 0]
    series_df = series_of(
        {
            "small": offsets,
            "large": [1e15 + x for x in offsets],
            "tiny": [1e-200 * x for x in offsets],
        }
    )
    assert [row.corr for row in correlate(series_df).collect()] == pytest.approx(
        [1] * 9, abs=1e-14
    )


def test_as_shares_flips_sign_for_negative_totals_and_returns_null_for_zero_totals(
    series_of,
):
    right_df = series_of({"negative": [-1, -2, -3], "cancelling": [-1, 0, 1]})
    pairs_df = correlate(series_of({"a": [1, 2, 3]}), right_df, as_shares=True)
    assert dict(collect_sorted_rows(pairs_df, "right_ndc", "corr")) == {
        "negative": pytest.approx(1),
        "cancelling": None,
    }


@pytest.mark.parametrize("length", [27, 60])
def test_tiled_correlation_emits_each_pair_exactly_once(series_of, monkeypatch, length):
    monkeypatch.setattr(correlation, "PAIR_BLOCK_ROWS", 7)
    values = np.random.default_rng(1).gamma(1, 100, (40, length))
    pairs = collect_sorted_rows(
        correlate(series_of({f"{n:02d}": row for n, row in enumerate(values)}))
    )
    assert [(int(a), int(b)) for a, b, _ in pairs] == list(product(range(40), repeat=2))
    np.testing.assert_allclose(
        [corr for *_, corr in pairs], np.corrcoef(values).ravel(), atol=1e-12
    )
    assert max(corr for *_, corr in pairs) <= 1


def test_pair_series_requires_same_start_year_and_length(series_of):
    series_df = series_of({"a": [1, 2], "b": [3]})
    shifted_df = series_df.withColumn("start_year", lit(2002))
    pairs_df = correlation.pair_series(series_df, series_df.union(shifted_df))
    assert collect_sorted_rows(pairs_df, "left_units", "right_units") == [
        ([1, 2], [1, 2]),
        ([3], [3]),
    ]


def test_state_series_pair_across_states_but_not_with_national_series(series_of):
    national_df = series_of({"a": [1, 2]})
    co_df, ny_df = (
        national_df.withColumn("state", lit(state)) for state in ("CO", "NY")
    )
    labeled_df = correlation.label_pairs(
        correlation.correlate_by_state(co_df, ny_df), ["ndc", "state"]
    )
    assert collect_sorted_rows(labeled_df, "source", "target") == [("a CO", "a NY")]
    with pytest.raises(InvalidArgument):
        correlate(national_df, co_df)


def test_filter_pairs_below_uses_exclusive_threshold(table):
    labeled_df = table(
        _LABELED_CORR_SCHEMA, [("a", "b", -0.89), ("a", "c", -0.8901), ("a", "d", None)]
    )
    assert collect_sorted_rows(correlation.filter_pairs_below(labeled_df)) == [
        ("a-c", -0.8901)
    ]


def test_matrix_sorts_labels_lexicographically_and_raises_on_conflicting_values(table):
    labeled_df = table(
        _LABELED_CORR_SCHEMA, [("9", "9", 1), ("9", "10", 0.5), ("10", "9", 0.5)]
    )
    matrix_df = correlation_matrix(labeled_df.union(labeled_df))
    assert [matrix_df.columns, *map(list, matrix_df.collect())] == [
        ["source", "10", "9"],
        ["10", None, 0.5],
        ["9", 0.5, 1],
    ]
    with pytest.raises(SparkRuntimeException, match="conflicting values for 9 10"):
        correlation_matrix(
            labeled_df.union(table(_LABELED_CORR_SCHEMA, [("9", "10", 0.6)]))
        ).collect()
