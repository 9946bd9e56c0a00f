"""Check that scanning clustered image embeddings matches brute-force search with fewer comparisons."""

import operator

import numpy as np
import pyarrow as pa
import pytest

from hemline.neighbors import kernels

N_PRODUCTS, N_CELLS, SIZE, K = 6_400, 8, 64, 5
IDS = np.arange(N_PRODUCTS)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(kernels, "_SWEPT_ROWS", 700)


def _photos(n_missing=0):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(N_PRODUCTS, 6)) @ rng.normal(
        size=(6, SIZE)
    ) + 0.2 * rng.normal(size=(N_PRODUCTS, SIZE))
    vectors[N_PRODUCTS - n_missing :] = 0
    return vectors


def _pack_vectors(vectors, groups, allows):
    arrow_vectors = pa.array(list(vectors))
    centroids, basis = kernels.fit_cells(arrow_vectors, SIZE, N_CELLS)
    columns = {
        "tile": kernels.nearest_centres(arrow_vectors, centroids, 1).flatten(),
        "role": np.full_like(IDS, kernels.AMONG_THEMSELVES),
        "block": np.zeros_like(IDS),
        "id": IDS,
        "group": groups,
        "vector": arrow_vectors,
        "demand": IDS * 10.0,
    }
    packed = kernels.pack_cells(
        iter([pa.record_batch(columns).sort_by("tile")]), SIZE, K, allows, basis
    )
    return pa.Table.from_batches(packed)["products"].to_pylist(), basis


def _check_sweep(vectors, groups, allows, n_asking=None):
    corpus_packs, basis = _pack_vectors(vectors, groups, allows)
    query_packs = corpus_packs[:n_asking]
    data = {
        "asking": query_packs + [None] * len(corpus_packs),
        "offered": [None] * len(query_packs) + corpus_packs,
    }
    results = pa.Table.from_batches(
        kernels.scan_candidates(
            iter(pa.table(data).to_batches(3)), SIZE, K, allows, basis
        )
    )
    actual = results.to_pandas().groupby("id").neighbor_id.agg(list)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    (queries,) = kernels._unpack([pa.array(query_packs)], SIZE)
    for query in queries.rows["id"].to_pylist()[::7]:
        ranked = np.argsort(
            -(unit_vectors @ unit_vectors[query]).round(9), kind="stable"
        )
        assert actual.get(query, []) == list(
            (ranked[allows(groups[ranked], groups[query])] if allows else ranked)[:K]
        )


@pytest.fixture
def unscreened(monkeypatch):
    """Record the number of queries in each full scan of a candidate block."""
    choose, sizes = kernels._CandidateIndex.choose, []
    monkeypatch.setattr(
        kernels._CandidateIndex,
        "choose",
        lambda self, rows: sizes.append(len(rows)) or choose(self, rows),
    )
    return sizes


@pytest.mark.parametrize(
    ("groups", "allows"), [(IDS, None), (IDS, operator.ne), (IDS % 5, operator.ne)]
)
def test_query_threshold_is_initialized_from_own_cell(unscreened, groups, allows):
    _check_sweep(_photos(), groups, allows)
    assert sum(unscreened) < N_PRODUCTS / 10


def test_candidates_far_from_all_queries_are_pruned(monkeypatch):
    original, pair_counts = kernels._exceeding, []
    monkeypatch.setattr(
        kernels,
        "_exceeding",
        lambda a, b, cutoffs: pair_counts.append(len(a) * len(b))
        or original(a, b, cutoffs),
    )
    # With a single centroid for all queries, pruning relies only on the candidates' own regions.
    monkeypatch.setattr(kernels, "_REGIONS", 1)
    _check_sweep(_photos(), IDS, operator.ne, n_asking=8)
    assert 0 < sum(pair_counts) < 8 * kernels._PACKED_ROWS * N_PRODUCTS / 5


def test_outlier_queries_do_not_widen_sketches_for_other_queries(monkeypatch):
    divide = kernels._QueryClusters.divide
    widths = set()
    monkeypatch.setattr(
        kernels._QueryClusters,
        "divide",
        lambda self, rows: widths.add(rows.shape[1]) or divide(self, rows),
    )
    # The lowest IDs are in the latest season, so a query with no embedding ties with many higher-ID candidates.
    seasons = np.where(IDS < N_PRODUCTS / 2, 2, IDS % 2)
    _check_sweep(_photos(n_missing=200), seasons, operator.lt)
    assert max(widths) < SIZE / 2


@pytest.mark.parametrize(("groups", "allows"), [(IDS, None), (IDS % 5, operator.ne)])
def test_queries_without_embeddings_are_searched_once_per_group(
    unscreened, groups, allows
):
    _check_sweep(_photos(n_missing=400), groups, allows)
    assert sum(unscreened) < N_PRODUCTS / 10
