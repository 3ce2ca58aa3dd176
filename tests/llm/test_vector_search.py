import math

import duckdb
import numpy as np
import pytest

from rxtrends.llm import adaptive_search, queries, queries_sql, recipes, vector_tiles
from rxtrends.llm.adaptive_search import (
    build_index,
    distance_ratio_bound,
    nearest_neighbors,
)
from rxtrends.llm.block_max_search import exact_top_k, iter_candidate_blocks
from tests.llm import samples


def make_edge_case_vectors() -> list[tuple]:
    """Return vectors with widely varying norms, a third of them identical, plus malformed ones."""
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(300, 8)) * rng.lognormal(size=(300, 1))).tolist()
    rows = [(n, vectors[0 if n % 3 == 0 else n]) for n in range(300)]
    malformed_vectors = [
        None,
        [None] * 8,
        [math.nan] * 8,
        [1.0, math.inf],
        [0.0] * 8,
        [],
        [2.0, -1.0],
    ]
    malformed_rows = [
        (400 + 20 * n, vector) for n, vector in enumerate(malformed_vectors)
    ]
    return [*rows, *malformed_rows, (None, vectors[1]), rows[20], (-20, vectors[2])]


def brute_force_knn(
    rows: list[tuple], k: int, transform=float, zeros: bool = True
) -> list[tuple]:
    valid_rows = [
        (vec_id, [transform(x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None and vector is not None
        if all(x is not None and math.isfinite(x) for x in vector)
        and (zeros or any(vector))
    ]
    neighbors = []
    for query_id, query in dict(valid_rows).items():
        if query_id % 20 == 0:
            scored = sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in valid_rows
                if vec_id != query_id
            )
            neighbors += [
                (query_id, rank, v, -score)
                for rank, (score, v) in enumerate(scored[:k], 1)
            ]
    return sorted(neighbors)


def quantized(x: float) -> int:
    return math.floor(64 * x)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(vector_tiles, "TILE_VALUES", 88)
    monkeypatch.setattr(vector_tiles, "QUERIES_AT_ONCE", 3)


def test_exact_search_matches_reference_sql(spark, large_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{large_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries_sql.TOP_SCORING_VECTORS).fetchall()
    assert sorted(queries.top_scoring_vectors(spark, large_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("k", [3, 400])
def test_exact_search_across_segments_matches_brute_force(spark, small_tiles, k):
    embeddings_df = samples.embeddings(spark, make_edge_case_vectors())
    top_k_df = exact_top_k(
        embeddings_df,
        recipes.select_query_vectors(embeddings_df),
        k,
        block_docs=4,
        segment_docs=16,
    )
    assert sorted(top_k_df.collect()) == brute_force_knn(
        make_edge_case_vectors(), k, quantized
    )


def test_scores_beyond_double_precision_stay_exact(spark):
    large_value = 2.0**24
    rows = [
        (0, [large_value, 1 / 64]),
        (1, [large_value, 1 / 64]),
        (2, [large_value, 2 / 64]),
        (3, [-1e300, 0]),
    ]
    embeddings_df = samples.embeddings(spark, rows)
    assert sorted(
        exact_top_k(
            embeddings_df, recipes.select_query_vectors(embeddings_df), 3
        ).collect()
    ) == [
        (0, 1, 2, 2**60 + 2),
        (0, 2, 1, 2**60 + 1),
        (0, 3, 3, -(2**63)),
    ]


def test_visits_blocks_by_descending_upper_bound_until_below_threshold():
    threshold, visited = np.array([-99]), []
    for _, blocks in iter_candidate_blocks(np.array([[1, 9, 5, 4, 7, 0]]), threshold):
        visited += blocks.tolist()
        threshold[0] = 5
    assert visited == [1, 4, 2]


def test_approximate_search_has_high_recall_and_exact_scores(spark, large_dir):
    rows = (
        recipes.load(spark, large_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(rows, 20)
    }
    neighbors = queries.approximate_neighbors(spark, large_dir).collect()
    hits = {
        (r.query_id, r.vec_id): r.score
        for r in neighbors
        if (r.query_id, r.vec_id) in ground_truth
    }
    assert len(neighbors) == len(ground_truth) and len(hits) >= 0.95 * len(ground_truth)
    assert hits == pytest.approx({pair: ground_truth[pair] for pair in hits}, rel=1e-12)


@pytest.mark.parametrize("k, probes", [(3, 99), (400, 1)])
def test_zero_significance_search_is_exact_with_all_lists_probed_or_large_k(
    spark, small_tiles, k, probes
):
    embeddings_df = samples.embeddings(spark, make_edge_case_vectors())
    index = build_index(embeddings_df, shard_rows=25, block_columns=2)
    assert (
        index.rows.groupBy("segment", "shard").count().filter("count >= 45").isEmpty()
    )
    actual = sorted(
        nearest_neighbors(
            index, recipes.select_query_vectors(embeddings_df), k, probes, 0
        ).collect()
    )
    expected = brute_force_knn(make_edge_case_vectors(), k, zeros=False)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx([row[3] for row in expected])


def test_scans_only_probed_lists_in_shared_segment(spark):
    vectors = np.random.default_rng(3).normal(size=(1_000, 8))
    embeddings_df = samples.embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, lists=10, shard_rows=500)
    assert len(set(index.segments)) == 2
    list_id_by_vec_id = dict(index.rows.select("vec_id", "list_id").collect())
    neighbors = nearest_neighbors(
        index, recipes.select_query_vectors(embeddings_df), 5, probes=1
    ).collect()
    assert len(neighbors) == 50 * 5
    assert all(
        list_id_by_vec_id[row.vec_id] == list_id_by_vec_id[row.query_id]
        for row in neighbors
    )


@pytest.mark.parametrize(
    "total, width, rows",
    [(0, 1, 1), (800, 64, 100), (10**9, 64, 32_768), (10**9, 4_096, 512)],
)
def test_segment_size_scales_with_input_up_to_tile_size(total, width, rows):
    assert vector_tiles.compute_segment_size(total, width) == rows


def test_clustered_vectors_need_few_probes(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(21, 32))
    vectors = centroids[np.arange(2_000) % 21] + rng.normal(0, 0.1, (2_000, 32))
    embeddings_df = samples.embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df)
    assert index.sizes.sum() == 2_000
    assert (
        adaptive_search.tune_probes(
            index, recipes.select_query_vectors(embeddings_df), 10
        )
        <= 4
    )


def test_pruning_respects_significance_level_and_drops_distant_candidates():
    rng = np.random.default_rng(2)
    unit_vectors = rng.normal(size=(20_000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    first_block = [unit_vectors[:, :16]]
    ratio_bounds = [distance_ratio_bound(16, 64, 0.05)]

    def compute_pass_rate(radius: float) -> float:
        radii = np.full((1, len(unit_vectors)), radius)
        _, candidate_indices = adaptive_search.prune_candidate_pairs(
            [np.zeros((1, 16))], first_block, radii, ratio_bounds
        )
        return len(candidate_indices) / len(unit_vectors)

    assert compute_pass_rate(1.0) == pytest.approx(0.95, abs=0.01)
    assert compute_pass_rate(0.3) < 0.05


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    embeddings_df = samples.embeddings(spark, rows)
    queries_df = recipes.select_query_vectors(embeddings_df)
    assert exact_top_k(embeddings_df, queries_df, 5).collect() == []
    assert nearest_neighbors(build_index(embeddings_df), queries_df, 5).collect() == []
