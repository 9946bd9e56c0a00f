"""Tests that nearest-neighbor search within a tile matches brute force while pruning most pairs."""

import operator

import numpy as np
import pyarrow as pa
import pytest

from hemline.neighbors import kernels

N_PRODUCTS, SIZE, K = 6_007, 64, 5


def _photos(kind):
    """Generate ``kind`` embeddings with outliers, duplicates, near ties and zero vectors (missing photos)."""
    rng = np.random.default_rng(8)
    noise = rng.normal(size=(N_PRODUCTS, SIZE))
    vectors = {
        "few directions": rng.normal(size=(N_PRODUCTS, 12))
        @ rng.normal(size=(12, SIZE))
        + 0.3 * noise,
        "tight clusters": rng.normal(size=(4, SIZE))[rng.integers(4, size=N_PRODUCTS)]
        + 0.1 * noise,
        "no structure": noise,
    }[kind]
    vectors[:40] = noise[0] + noise[40:80]
    vectors[100:300] = vectors[100]
    vectors[300:340] = vectors[300] + 1e-4 * noise[400:440]
    vectors[340:380] = 0
    return vectors[rng.permutation(N_PRODUCTS)]


def _search(vectors, groups, allows):
    ids = np.arange(N_PRODUCTS)
    columns = {
        "tile": np.zeros_like(ids),
        "role": np.full_like(ids, kernels.AMONG_THEMSELVES),
        "id": ids,
        "group": groups,
        "vector": list(vectors),
        "demand": ids * 10.0,
    }
    result_batches = kernels.search_tiles(
        iter([pa.record_batch(columns).take(ids[::-1])]), SIZE, K, allows
    )
    return pa.Table.from_batches(result_batches).to_pandas()


@pytest.mark.parametrize("kind", ["few directions", "tight clusters", "no structure"])
@pytest.mark.parametrize(
    ("n_groups", "allows"), [(1, None), (N_PRODUCTS, operator.ne), (4, operator.lt)]
)
def test_pruned_tile_search_matches_brute_force(kind, n_groups, allows):
    vectors = _photos(kind)
    groups = np.arange(N_PRODUCTS) % n_groups
    neighbors_pdf = _search(vectors, groups, allows).sort_values("neighbor_id")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    for query_id in range(0, N_PRODUCTS, 13):
        similarity = unit_vectors @ unit_vectors[query_id]
        ranked = np.argsort(-similarity.round(9), kind="stable")
        expected = np.sort(
            (ranked[allows(groups[ranked], groups[query_id])] if allows else ranked)[:K]
        )
        actual = neighbors_pdf[neighbors_pdf.id == query_id]
        assert list(actual.neighbor_id) == list(expected)
        np.testing.assert_allclose(
            actual.similarity, similarity[expected], rtol=0, atol=1e-12
        )


@pytest.mark.parametrize("kind", ["few directions", "no structure"])
def test_tile_search_prunes_most_pairs_before_ranking(monkeypatch, kind):
    original_largest = kernels._largest
    pair_counts = []
    monkeypatch.setattr(
        kernels,
        "_largest",
        lambda scores, n: pair_counts.append(scores.size)
        or original_largest(scores, n),
    )
    assert (
        len(_search(_photos(kind), np.arange(N_PRODUCTS), operator.ne))
        == N_PRODUCTS * K
    )
    assert sum(pair_counts) < N_PRODUCTS**2 / 3


def _run_sweep(vectors, groups, allows, queries):
    ids = np.random.default_rng(2).permutation(N_PRODUCTS)
    demand = pa.array(ids * 10.0, mask=ids % 7 == 0)
    products = pa.record_batch(
        {
            "id": ids,
            "group": groups[ids],
            "vector": list(vectors[ids]),
            "demand": demand,
        }
    )
    query_blocks, candidate_blocks = (
        pa.concat_batches(list(kernels.pack_products([batch], SIZE)))[
            "products"
        ].to_pylist()
        for batch in (products.filter(np.isin(ids, queries)), products)
    )
    columns = {
        "asking": query_blocks + [None] * (len(candidate_blocks) - 1),
        "offered": [None] * (len(query_blocks) - 1) + candidate_blocks,
    }
    return pa.Table.from_batches(
        kernels.scan_candidates(iter(pa.table(columns).to_batches(3)), SIZE, K, allows)
    )


@pytest.mark.parametrize("kind", ["few directions", "tight clusters", "no structure"])
@pytest.mark.parametrize(
    ("n_groups", "allows"), [(1, None), (N_PRODUCTS, operator.ne), (4, operator.lt)]
)
def test_multi_block_scan_matches_brute_force(monkeypatch, kind, n_groups, allows):
    monkeypatch.setattr(kernels, "_SWEPT_ROWS", 700)
    monkeypatch.setattr(kernels, "_MIN_PROJECTED_ROWS", 500)
    vectors = _photos(kind)
    groups = np.arange(N_PRODUCTS) % n_groups
    queries = range(0, N_PRODUCTS, 13)
    results = _run_sweep(vectors, groups, allows, queries)
    expected_demand = [
        10.0 * neighbor_id if neighbor_id % 7 else None
        for neighbor_id in results["neighbor_id"].to_pylist()
    ]
    assert results["neighbor_demand"].to_pylist() == expected_demand
    neighbors_pdf = results.to_pandas()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    for query_id in queries:
        similarity = unit_vectors @ unit_vectors[query_id]
        ranked = np.argsort(-similarity.round(9), kind="stable")
        expected = (
            ranked[allows(groups[ranked], groups[query_id])] if allows else ranked
        )[:K]
        actual = neighbors_pdf[neighbors_pdf.id == query_id]
        assert list(actual.neighbor_id) == list(expected)
        np.testing.assert_allclose(
            actual.similarity, similarity[expected], rtol=0, atol=1e-12
        )


def test_scan_reuses_query_thresholds_across_blocks(monkeypatch):
    monkeypatch.setattr(kernels, "_SWEPT_ROWS", 700)
    original_choose = kernels._CandidateIndex.choose
    query_counts = []
    monkeypatch.setattr(
        kernels._CandidateIndex,
        "choose",
        lambda self, rows: query_counts.append(len(rows))
        or original_choose(self, rows),
    )
    ids = np.arange(N_PRODUCTS)
    assert (
        len(_run_sweep(_photos("no structure"), ids, operator.ne, ids))
        == N_PRODUCTS * K
    )
    assert sum(query_counts) < 2 * N_PRODUCTS


def test_scan_prunes_candidates_in_distant_clusters(monkeypatch):
    monkeypatch.setattr(kernels, "_SWEPT_ROWS", 700)
    original_exceeding = kernels._exceeding
    pair_counts = []
    monkeypatch.setattr(
        kernels,
        "_exceeding",
        lambda a, b, thresholds: pair_counts.append(len(a) * len(b))
        or original_exceeding(a, b, thresholds),
    )
    rng = np.random.default_rng(5)
    ids = np.arange(N_PRODUCTS)
    centroids = rng.normal(size=(30, SIZE))[rng.integers(30, size=N_PRODUCTS)]
    vectors = centroids + 0.5 * rng.normal(size=centroids.shape)
    results = _run_sweep(vectors, ids, operator.ne, ids).sort_by("id")
    assert 0 < sum(pair_counts) < N_PRODUCTS**2 / 10
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.argsort(
        -(unit_vectors[::7] @ unit_vectors.T).round(9), kind="stable"
    )[:, 1 : K + 1]
    np.testing.assert_array_equal(
        results["neighbor_id"].to_numpy().reshape(-1, K)[::7], expected
    )


@pytest.mark.parametrize("size", [2, 3, 20])
def test_cluster_pruning_keeps_all_pairs_above_threshold(size):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(2, 900, size))
    queries, candidates = (
        vectors / np.linalg.norm(vectors, axis=2, keepdims=True)
    ).astype(np.float32)
    candidates[:20], candidates[20:60] = 0, queries[:40]
    thresholds = rng.choice(
        [-1.0001, -0.5, -1e-4, 0.5, 0.9, 0.9999], len(queries)
    ).astype(np.float32)
    clusters = kernels._QueryClusters(queries)
    is_found = np.zeros((len(queries), len(candidates)), bool)
    clusters.divide(candidates)
    for rows, columns in clusters.reaching(np.arange(len(queries)), thresholds):
        is_found[rows, columns] = True
    assert is_found[queries @ candidates.T > thresholds[:, None] + 1e-6].all()
