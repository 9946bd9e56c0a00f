"""Tests for nearest-neighbor search against brute force, and for the features derived from it."""

import numpy as np
import pytest
from hemline.neighbors import kernels, search
from hemline.neighbors.forecast import photo_plan, with_neighbor_features
from hemline.neighbors.search import (
    ANY_PRODUCT,
    EARLIER_SEASONS,
    OTHER_FOLDS,
    OTHER_PRODUCTS,
    exact_neighbors,
    with_vectors,
)
from hemline.queries import features
from hemline.sources.tables import create_small_df
from tests.support import assert_rows


def _make_products_df(spark, vectors, size):
    rows = [
        (
            product_id,
            None if vector is None else ",".join(map(str, vector)),
            10 * product_id,
            product_id % 3,
            product_id % 4,
        )
        for product_id, vector in enumerate(vectors, start=1)
    ]
    schema = "id long, image_embedding string, demand double, fold int, id_season int"
    return with_vectors(create_small_df(spark, rows[::-1], schema), size)


def _collect_unit_vectors(products_df, size):
    products_pdf = products_df.toPandas().sort_values("id", ignore_index=True)
    vectors = np.array(
        [np.zeros(size) if v is None else v for v in products_pdf.vector]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return products_pdf, vectors / np.where(norms == 0, 1, norms)


def _find_neighbors_brute_force(products_df, size, k, eligible):
    products_pdf, unit_vectors = _collect_unit_vectors(products_df, size)
    groups = products_pdf[eligible.column]
    for query_idx, similarities in enumerate(unit_vectors @ unit_vectors.T):
        ranked = np.lexsort([products_pdf.id, -similarities.round(9)])
        candidates = [
            c
            for c in ranked
            if not eligible.allows or eligible.allows(groups[c], groups[query_idx])
        ]
        for rank, c in enumerate(candidates[:k], start=1):
            yield products_pdf.id[query_idx], rank, products_pdf.id[c], similarities[
                c
            ], products_pdf.demand[c]


@pytest.fixture(scope="module")
def crowded(spark):
    """Return products where a third share one embedding and others have null, zero or nearly identical ones."""
    rng = np.random.default_rng(3)
    placeholder = rng.normal(size=6)
    near_ties = rng.normal(size=6) + 3e-4 * rng.normal(size=(30, 6))
    vectors = [
        *rng.normal(size=(60, 6)),
        *[placeholder] * 50,
        *near_ties,
        *[None, np.zeros(6)] * 5,
    ]
    return _make_products_df(
        spark, [vectors[n] for n in rng.permutation(len(vectors))], 6
    )


@pytest.mark.parametrize(
    "eligible", [ANY_PRODUCT, OTHER_PRODUCTS, OTHER_FOLDS, EARLIER_SEASONS]
)
@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({}, id="few tiles"),
        pytest.param({"MAX_BLOCK_ROWS": 4}, id="distinct photos"),
        pytest.param(
            {
                "MAX_BLOCK_ROWS": 4,
                "MAX_BROADCAST_QUERIES": 0,
                "MAX_TILE_PAIRS": 200,
                "_MAX_TASKS": 7,
            },
            id="many tiles per task",
        ),
    ],
)
def test_exact_search_matches_brute_force_for_any_partitioning(
    monkeypatch, crowded, eligible, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    neighbors_df = exact_neighbors(crowded, crowded, 5, eligible)
    assert_rows(
        neighbors_df, _find_neighbors_brute_force(crowded, 6, 5, eligible), 1e-12
    )


@pytest.mark.parametrize("eligible", [OTHER_PRODUCTS, EARLIER_SEASONS])
@pytest.mark.parametrize("few_queries", [0, 1_000])
def test_search_between_two_tables_matches_brute_force(
    monkeypatch, configure, crowded, eligible, few_queries
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr(search, "MAX_BLOCK_ROWS", 20)
    monkeypatch.setattr(search, "MAX_BROADCAST_QUERIES", few_queries)
    neighbors_df = exact_neighbors(crowded.select("*"), crowded, 5, eligible)
    assert_rows(
        neighbors_df, _find_neighbors_brute_force(crowded, 6, 5, eligible), 1e-12
    )


@pytest.mark.parametrize("block_rows", [60, 1_000])
def test_chunked_block_multiplication_matches_brute_force(
    monkeypatch, crowded, block_rows
):
    monkeypatch.setattr(search, "MAX_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(kernels, "_CHUNK_CELLS", 9 * kernels._CHUNK_SIDE)
    neighbors_df = exact_neighbors(crowded, crowded, 5, OTHER_PRODUCTS)
    assert_rows(
        neighbors_df, _find_neighbors_brute_force(crowded, 6, 5, OTHER_PRODUCTS), 1e-12
    )


def test_season_filter_applies_within_shared_band(monkeypatch, crowded):
    monkeypatch.setattr(search, "_BANDS", 3)
    neighbors_df = exact_neighbors(crowded, crowded, 5, EARLIER_SEASONS)
    assert_rows(
        neighbors_df, _find_neighbors_brute_force(crowded, 6, 5, EARLIER_SEASONS), 1e-12
    )


def test_handles_tiles_spanning_arrow_batches(crowded, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    neighbors_df = exact_neighbors(crowded, crowded, 5, OTHER_PRODUCTS)
    assert_rows(
        neighbors_df, _find_neighbors_brute_force(crowded, 6, 5, OTHER_PRODUCTS), 1e-12
    )


def test_similarity_is_scale_invariant_at_extreme_magnitudes(spark):
    products_df = _make_products_df(spark, [(3e200, 4e200), (4e-200, 3e-200)], 2)
    neighbors_df = exact_neighbors(products_df, products_df, 20, OTHER_PRODUCTS)
    assert_rows(neighbors_df, [(1, 1, 2, 0.96, 20), (2, 1, 1, 0.96, 10)])


def _features(products_df):
    return products_df.drop("vector", "demand", "fold", "id_season")


def test_neighbor_features_match_worked_example(spark):
    products_df = _make_products_df(spark, [(1, 0), (0.8, 0.6), (0, 1), None], 2)
    expected = [
        (1, 0.4, 0.8, 25, 19.999975),
        (2, 0.7, 0.8, 20, 18.571415),
        (3, 0.3, 0.6, 15, 19.999967),
        (4, 0, 0, 15, 0),
    ]
    assert_rows(_features(with_neighbor_features(products_df, k=2)), expected, 1e-6)


def test_single_product_falls_back_to_own_demand(spark):
    single_product_df = _make_products_df(spark, [(1, 0)], 2)
    assert_rows(
        _features(with_neighbor_features(single_product_df)), [(1, 0, 0, 10, 10)]
    )


def test_features_and_plan_are_zero_for_empty_history(spark):
    new_products_df = _make_products_df(spark, [(1, 0)], 2)
    history_df = _make_products_df(spark, [], 2)
    assert_rows(
        _features(with_neighbor_features(new_products_df, history_df)),
        [(1, 0, 0, 0, 0)],
    )
    assert_rows(photo_plan(new_products_df, history_df), [(1, 0, 0)])


def _compute_recall(neighbors_df, queries, corpus, size, k):
    """Return recall@k for ``neighbors_df``, asserting that its ranks and similarities are correct."""
    (queries_pdf, query_vectors), (corpus_pdf, corpus_vectors) = _collect_unit_vectors(
        queries, size
    ), _collect_unit_vectors(corpus, size)
    exact_scores = query_vectors @ corpus_vectors.T
    exact_scores[~query_vectors.any(axis=1)] = exact_scores[
        :, ~corpus_vectors.any(axis=1)
    ] = -np.inf
    if queries is corpus:
        np.fill_diagonal(exact_scores, -np.inf)
    edges_pdf = neighbors_df.toPandas().sort_values(["id", "neighbor_rank"])
    query_idx = queries_pdf.id.searchsorted(edges_pdf.id)
    neighbor_idx = corpus_pdf.id.searchsorted(edges_pdf.neighbor_id)
    np.testing.assert_allclose(
        edges_pdf.similarity, exact_scores[query_idx, neighbor_idx], atol=1e-12
    )
    assert not edges_pdf.duplicated(["id", "neighbor_id"]).any()
    assert (edges_pdf.neighbor_rank == edges_pdf.groupby("id").cumcount() + 1).all()
    assert not (edges_pdf.groupby("id").similarity.diff() > 1e-9).any()
    top_k_scores = np.sort(exact_scores, axis=1)[:, -k:]
    return (
        np.sum(edges_pdf.similarity >= top_k_scores[query_idx, 0] - 1e-9)
        / np.isfinite(top_k_scores).sum()
    )


def test_approximate_features_correlate_with_exact_features(spark, large_dir):
    exact_pdf, approx_pdf = (
        query(spark, large_dir).toPandas().set_index("id").sort_index()
        for query in (features.training_features, features.approx_training_features)
    )
    assert exact_pdf.iloc[:, :-4].equals(approx_pdf.iloc[:, :-4])
    assert exact_pdf.iloc[:, -4:].corrwith(approx_pdf.iloc[:, -4:]).min() > 0.97
