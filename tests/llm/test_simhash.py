import random
import re
from itertools import combinations

import pytest
import xxhash

from rxtrends.llm import queries
from rxtrends.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_groups,
)
from tests.llm import samples


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def test_groups_match_brute_force_pairwise_comparison(spark, documents, tmp_path):
    overlapping_rows = [(-n, samples.prose(0, 900)[12 * n :]) for n in range(1, 80)]
    docs = documents.union(
        samples.documents(spark, overlapping_rows).select(documents.columns)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in docs.collect()
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(component))
        for component in find_connected_components(fingerprints, near_pairs)
        for doc_id in component
    ]
    assert sorted(
        queries.near_duplicate_groups(spark, str(tmp_path)).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_within_hamming_radius(table, radius):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(120):
        fingerprint = rng.choice(sorted(fingerprints))
        for bit in rng.sample(
            [0, 1, 2, 7, 8, 20, 31, 32, 33, 40, 61, 62], rng.randint(1, 5)
        ):
            fingerprint ^= 1 << bit
        fingerprints.add(fingerprint)
    edges = find_near_duplicate_edges(
        table("fingerprint bigint", [(fp,) for fp in fingerprints]), radius
    ).collect()
    near_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert len(set(edges)) == len(edges)
    assert all(0 < distance(*edge) <= radius for edge in edges)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_pairs
    )


@pytest.mark.parametrize("size", [1, 5])
def test_returns_every_edge_case_row_with_its_fingerprint(odd_docs, size):
    actual = simhash_groups(odd_docs, size).collect()
    expected = [
        (row[0], reference_fingerprint(row[1], size))
        for row in samples.make_edge_case_rows()
    ]
    assert sorted(
        ((r.doc_id, r.fingerprint % 2**64) for r in actual), key=str
    ) == sorted(expected, key=str)
    assert {row.component_id for row in actual if row.fingerprint == 0} == {0}


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    duplicates = {(1, ""), (2, " \t\n"), (None, None), (10, samples.prose(10, 90))}
    assert samples.collect_multiset(deduplicated_df) == {
        row: 1
        for row in samples.collect_multiset(odd_docs)
        if row[:2] not in duplicates
    }


def test_empty_input_returns_no_rows(odd_docs):
    assert simhash_groups(odd_docs.limit(0)).collect() == []
    assert drop_near_duplicates(odd_docs.limit(0)).collect() == []
