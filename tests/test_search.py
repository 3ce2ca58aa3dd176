"""Test similarity searches against brute force, using both default and small cell and tile sizes."""

import numpy as np
import pyarrow as pa
import pytest

from rxtrends.operators import components, hashed_search, kernels, search, shape_index
from tests.comparison import get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def values() -> np.ndarray:
    """Generate noisy bell-shaped series; a third are multiples of one series and two are constant."""
    rng = np.random.default_rng(5)
    peak = rng.uniform(-5, 32, (400, 1))
    width = rng.uniform(1, 14, (400, 1))
    rows = np.exp(-(((np.arange(27) - peak) / width) ** 2)) * rng.lognormal(
        8, 0.12, (400, 27)
    )
    rows[::3] = rows[0] * rng.uniform(1, 9, (134, 1))
    rows[[1, 2]] = 4.0
    return rows


@pytest.fixture(scope="module")
def true_corr(values) -> np.ndarray:
    with np.errstate(invalid="ignore"):
        return np.corrcoef(values)


@pytest.fixture(params=["usual", "small"])
def series(request, monkeypatch, series_of, values):
    if request.param == "small":
        monkeypatch.setattr(shape_index, "CELL_ROWS", 20)
        monkeypatch.setattr(shape_index, "SEARCH_BLOCK_ROWS", 25)
    return series_of({f"{n:03d}": row for n, row in enumerate(values)})


@pytest.mark.parametrize("below", [-0.89, 0.2])
def test_anticorrelated_pairs_match_brute_force(series, true_corr, below):
    actual = {
        (int(a), int(b)): corr
        for a, b, corr in search.find_anticorrelated_pairs(
            series, below=below
        ).collect()
    }
    expected = {
        (a, b): true_corr[a, b] for a, b in np.argwhere(true_corr < below).tolist()
    }
    assert len(expected) > 100
    assert actual == pytest.approx(expected, abs=1e-12)
    assert all(corr == actual[b, a] for (a, b), corr in actual.items())


@pytest.mark.parametrize("k, opposite", [(10, False), (1, True)])
def test_nearest_neighbors_match_brute_force(series, true_corr, k, opposite):
    nonconstant_ids = np.flatnonzero(~np.isnan(true_corr.diagonal())).tolist()
    sort_keys = true_corr.round(9) * (1 if opposite else -1)
    expected = [
        (f"{a:03d}", rank, f"{b:03d}")
        for a in nonconstant_ids
        for rank, (_, b) in enumerate(
            sorted((sort_keys[a, b], b) for b in nonconstant_ids if b != a)[:k], 1
        )
    ]
    neighbors_df = search.find_nearest_neighbors(series, k=k, opposite=opposite)
    assert (
        collect_sorted_rows(neighbors_df, "left_ndc", "rank", "right_ndc") == expected
    )


def test_clusters_match_connected_components(series, true_corr):
    reachable = (true_corr > 0.98) | np.eye(len(true_corr), dtype=bool)
    for _ in range(9):
        reachable = reachable @ reachable
    expected = [
        (f"{n:03d}", f"{row.argmax():03d}", row.sum())
        for n, row in enumerate(reachable)
    ]
    assert (
        collect_sorted_rows(search.cluster_correlated_series(series, 0.98)) == expected
    )


def test_search_prunes_most_candidate_pairs_on_small_input(
    series_of, values, monkeypatch
):
    candidate_counts = []
    original_cut_into_tiles = shape_index.cut_into_tiles

    def spy_cut_into_tiles(left, right, by, block_rows):
        candidate_counts.append(left.join(right, by).count())
        return original_cut_into_tiles(left, right, by, block_rows)

    monkeypatch.setattr(shape_index, "cut_into_tiles", spy_cut_into_tiles)
    search.find_anticorrelated_pairs(
        series_of({str(n): row for n, row in enumerate(values)})
    )
    assert 0 < sum(candidate_counts) < 0.2 * len(values) ** 2


@pytest.mark.parametrize("below", [-0.89, 0.2])
def test_lsh_has_high_recall_and_no_false_positives(
    series_of, values, true_corr, below
):
    series = series_of({str(n): row for n, row in enumerate(values)})
    rows = hashed_search.find_opposing_pairs_lsh(series, series, below).collect()
    actual = {(int(a), int(b)): corr for a, b, corr in rows}
    assert len(rows) == len(actual) >= 0.95 * (true_corr < below).sum()
    assert actual == pytest.approx(
        {pair: min(true_corr[pair], below) for pair in actual}, abs=1e-12
    )


def test_lsh_cost_is_subquadratic():
    def estimate_cost(num_rows: int) -> float:
        num_tables, num_planes = hashed_search.choose_lsh_parameters(
            num_rows, num_rows, -0.89, hashed_search.MISS_CHANCE
        )
        return num_tables * (num_rows + num_rows**2 / 2**num_planes)

    assert estimate_cost(10**8) / estimate_cost(10**4) < (10**4) ** 1.3


def test_lsh_does_not_shuffle_pairs(series_of, values):
    series = series_of({str(n): row for n, row in enumerate(values)})
    plan_tree = get_query_plan(
        hashed_search.find_opposing_pairs_lsh(series, series)
    ).partition("\n\n")[0]
    downstream_plan, pairing_node, _ = plan_tree.partition("FlatMapGroupsInArrow")
    assert (
        pairing_node
        and "Exchange" not in downstream_plan
        and "SortMergeJoin" not in plan_tree
    )


def test_lsh_pairs_are_unique_with_tiling_duplicate_rows_and_mixed_year_ranges(
    series_of, values, monkeypatch
):
    short_series = {None: [1, 2, 3], "falling": [6, 4, 2]}
    series = series_of(
        {str(n): list(row) for n, row in enumerate(values)} | short_series
    )
    baseline = collect_sorted_rows(
        hashed_search.find_opposing_pairs_lsh(series, series)
    )
    assert baseline[0] == (None, "falling", pytest.approx(-1))
    assert len({row[:2] for row in baseline}) == len(baseline) > 100
    monkeypatch.setattr(hashed_search, "BUCKET_BLOCK_ROWS", 25)
    assert (
        collect_sorted_rows(
            hashed_search.find_opposing_pairs_lsh(series.union(series), series)
        )
        == baseline
    )


def test_dense_bucket_yields_pairs_in_bounded_batches():
    num_rows = 1_100
    unit_vector = np.array([1, -1]) / np.sqrt(2)
    key_cols = ["left_id", "right_id"]
    side_tables = [
        pa.table(
            {
                "table": [0] * num_rows,
                f"{side}_id": range(num_rows),
                f"{side}_units": [units] * num_rows,
            }
        )
        for side, units in (("left", unit_vector), ("right", -unit_vector))
    ]
    tile = pa.concat_tables(side_tables, promote_options="default")
    batches = list(
        kernels.iter_new_opposing_pairs(tile, key_cols, -0.89, np.ones((1, 1, 2)))
    )
    assert max(map(len, batches)) < 200_000
    pairs = pa.Table.from_batches(batches)
    assert len(pairs) == len(pairs.group_by(key_cols).aggregate([])) == num_rows**2


def test_thresholds_are_compared_in_double_precision(series_of, values, true_corr):
    series = series_of({"a": values[4], "b": values[5]})
    corr = true_corr[4, 5]
    for margin, expected_pair_count, expected_groups in (
        (1e-11, 2, ["a", "b"]),
        (-1e-11, 0, ["a", "a"]),
    ):
        assert (
            search.find_anticorrelated_pairs(series, below=corr + margin).count()
            == expected_pair_count
        )
        clusters_df = search.cluster_correlated_series(series, corr + margin)
        assert [
            group for _, group in collect_sorted_rows(clusters_df, "ndc", "group")
        ] == expected_groups


def test_index_of_duplicate_series_finds_all_pairs(series_of, monkeypatch):
    monkeypatch.setattr(shape_index, "CELL_ROWS", 2)
    patterns = [[0, 1], [1, 0], [1, 0, 0]]
    series = series_of({str(n): patterns[n % 3] for n in range(60)})
    assert search.find_anticorrelated_pairs(series).count() == 2 * 20 * 20


def test_bounds_prune_most_cells_without_false_negatives(values):
    centred = values[3:] - values[3:].mean(axis=1, keepdims=True)
    vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    vector_array = pa.array(vectors.tolist())
    pivots = vectors[1:90:3]
    cell_ids = kernels.nearest_cell(vector_array, pivots).to_numpy()
    lower_bounds, upper_bounds = (
        np.array([agg_fn(vectors[cell_ids == c], axis=0) for c in range(30)])
        for agg_fn in (np.min, np.max)
    )
    thresholds = pa.array([0.95] * len(vectors))
    voronoi_cells = kernels.VoronoiCells(pivots, lower_bounds, upper_bounds)
    candidate_cells = kernels.reachable_cells(
        vector_array, thresholds, voronoi_cells
    ).to_pylist()
    assert all(
        set(cell_ids[vectors @ vector >= 0.95]) <= set(cells)
        for vector, cells in zip(vectors, candidate_cells)
    )
    assert np.mean([len(cells) for cells in candidate_cells]) < 6


def test_connected_components_are_computed_per_group_for_path_and_star_graphs(table):
    path = np.random.default_rng(2).permutation(40).tolist()
    path_edges = [("a", max(pair), min(pair)) for pair in zip(path, path[1:])]
    star_edges = [("b", 99, leaf) for leaf in range(5, 50)] + [("b", 2, 1)] * 2
    edges_df = table("part string, node int, parent int", path_edges + star_edges)
    assert collect_sorted_rows(components.connected_components(edges_df, ["part"])) == [
        *(("a", node, 0) for node in range(1, 40)),
        ("b", 2, 1),
        *(("b", node, 5) for node in [*range(6, 50), 99]),
    ]
