"""Scaling tests: exact search shuffles and queries each product a constant number of times."""

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit, when

from hemline.neighbors import search
from hemline.neighbors.cells import block_number
from hemline.neighbors.search import (
    EARLIER_SEASONS,
    OTHER_FOLDS,
    OTHER_PRODUCTS,
    exact_neighbors,
    with_vectors,
)
from hemline.operators import lookup
from hemline.sources.tables import create_small_df
from tests.support import assert_rows, collect_sorted_rows

N_PRODUCTS, K = 120, 3


@pytest.fixture(scope="module")
def products(spark):
    vectors = np.random.default_rng(4).normal(size=(N_PRODUCTS, 6))
    rows = [
        (key, ",".join(map(str, vector)), 10 * key, key % 5, key % 4)
        for key, vector in enumerate(vectors)
    ]
    schema = "id long, image_embedding string, demand double, fold int, id_season int"
    return with_vectors(create_small_df(spark, rows, schema), 6)


@pytest.mark.parametrize(
    ("eligible", "is_one_table"),
    [
        (OTHER_PRODUCTS, True),
        (OTHER_FOLDS, True),
        (EARLIER_SEASONS, True),
        (OTHER_PRODUCTS, False),
    ],
)
def test_ranked_row_count_does_not_grow_with_block_count(
    monkeypatch, products, eligible, is_one_table
):
    monkeypatch.setattr(search, "MAX_BLOCK_ROWS", 15)
    monkeypatch.setattr(search, "MAX_BROADCAST_QUERIES", 0)
    rank, row_counts = search.best_candidates, []
    monkeypatch.setattr(
        search,
        "best_candidates",
        lambda df, k: row_counts.append(df.count()) or rank(df, k),
    )
    exact_neighbors(
        products if is_one_table else products.select("*"), products, K, eligible
    )
    assert 0 < sum(row_counts) <= 2 * K * N_PRODUCTS


@pytest.mark.parametrize(
    ("eligible", "is_one_table", "placing_rows"),
    [(OTHER_FOLDS, True, 60), (EARLIER_SEASONS, False, 60), (OTHER_PRODUCTS, False, 0)],
)
def test_search_is_exact_with_small_cells(
    monkeypatch, products, eligible, is_one_table, placing_rows
):
    corpus_df = products if is_one_table else products.filter("id % 3 > 0")
    expected = collect_sorted_rows(exact_neighbors(products, corpus_df, K, eligible))
    limits = {
        "MAX_BLOCK_ROWS": 15,
        "MAX_BROADCAST_QUERIES": 0,
        "CELL_ROWS": 4,
        "PLACING_ROWS": placing_rows,
    }
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    assert_rows(exact_neighbors(products, corpus_df, K, eligible), expected, 1e-12)


def test_skewed_cell_is_split_into_balanced_blocks(spark):
    cell = when(col("id") < 100, 0).otherwise(2)
    block_counts_df = (
        spark.range(8_000).groupBy(block_number(cell, [100, 0, 7_900], 8)).count()
    )
    assert dict(block_counts_df.collect()) == pytest.approx(
        dict.fromkeys(range(8), 1_000), rel=0.15
    )


def test_candidates_are_scanned_once_per_two_query_blocks():
    n_products = 96 * search.MAX_BLOCK_ROWS
    height, width = search._scan_grid_shape(n_products, n_products, cores=12)
    assert height == 48 and n_products**2 / (height * width) <= search.MAX_SWEEP_PAIRS


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_deduplicates_without_sorting_or_checkpointing_vectors(
    monkeypatch, products, broadcast_bytes
):
    placeholder = array_repeat(lit(1.0), 6)
    vector = when(col("id") % 2 == 0, placeholder).when(
        col("id") % 3 > 0, col("vector")
    )
    duplicates_df = products.withColumn("vector", vector).withMetadata(
        "vector", {"size": 6}
    )
    expected = collect_sorted_rows(
        exact_neighbors(duplicates_df, duplicates_df, K, OTHER_PRODUCTS)
    )
    checkpoint = type(duplicates_df).checkpoint
    stored_cols = []
    monkeypatch.setattr(
        type(duplicates_df),
        "checkpoint",
        lambda df: stored_cols.extend(df.columns) or checkpoint(df),
    )
    monkeypatch.setattr(search, "MAX_BLOCK_ROWS", 15)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    assert_rows(
        exact_neighbors(duplicates_df, duplicates_df, K, OTHER_PRODUCTS),
        expected,
        1e-12,
    )
    assert stored_cols and "vector" not in stored_cols


@pytest.mark.parametrize("n_visitors", [200_000, 2_000_000])
def test_hot_cell_is_split_into_bounded_tiles(n_visitors):
    height, width = search._tile_grid_shape(n_visitors, 3_000, search.MAX_TILE_PAIRS)
    assert (
        width == 1
        and search.MAX_BLOCK_ROWS < n_visitors / height <= 2 * search.MAX_BLOCK_ROWS
    )
