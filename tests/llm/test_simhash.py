"""Tests for SimHash fingerprints, the Gray-order index and connected components against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from hemline.llm import queries
from hemline.llm.components import connected_components
from hemline.llm.gray_index import GrayIndex
from hemline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from hemline.sources.tables import create_small_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_component_labels(node_ids, fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.array(node_ids)
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def make_clustered_fingerprints(max_distance):
    """Generate boundary values, a dense cluster and random walks with some steps just over ``max_distance``."""
    rng = random.Random(max_distance)
    values = {0, 1 << 63, (1 << 64) - 1, (1 << 63) - 1}

    def flip_random_bits(value, max_bits):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits))
        )

    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(25):
            values.add(value := flip_random_bits(value, max_distance + 1))
    return sorted(
        values | {flip_random_bits(0xABCDEF, max_distance + 3) for _ in range(400)}
    )


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(3, 16_384), (3, 3), (0, 50), (6, 50)]
)
def test_index_components_match_brute_force(spark, max_distance, page_size):
    values = make_clustered_fingerprints(max_distance)
    node_ids = list(map(to_signed_int64, values))
    index = GrayIndex.build(
        create_small_df(spark, zip(node_ids), "fingerprint long"),
        max_distance,
        page_size,
    )
    roots = dict(connected_components(index.spanning_links()).collect())
    assert [roots.get(node, node) for node in node_ids] == reference_component_labels(
        node_ids, values, max_distance
    )


def test_pages_are_in_gray_order(spark):
    index = GrayIndex.build(spark.range(64).toDF("fingerprint"), max_distance=0)
    assert index.pages.first().codes == [rank ^ rank >> 1 for rank in range(64)]


def test_upper_index_levels_prune_most_page_pairs(spark):
    index = GrayIndex.build(
        spark.range(4_000).select(xxhash64("id").alias("fingerprint")), 3, page_size=20
    )
    assert 4 * index.n_pages <= index.close_pages().count() <= 5 * index.n_pages


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(n + 1, n) for n in range(60)]
        + [(500, n) for n in range(100, 400)]
        + [(7, 7), (900, 900)]
    )
    roots_df = connected_components(create_small_df(spark, edges * 2, "a long, b long"))
    assert to_multiset(roots_df) == to_multiset(
        [(n, 0) for n in range(1, 61)] + [(n, 100) for n in (*range(101, 400), 500)]
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    expected_groups = [1, 1, 1, 4, 5, 6, 7, 7, 7, None, 1]
    assert to_multiset(
        near_duplicate_groups(make_edge_case_documents(spark))
    ) == to_multiset(
        (doc_id, to_signed_int64(reference_fingerprint(text)), group)
        for (doc_id, text), group in zip(EDGE_CASE_ROWS, expected_groups)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        (*EDGE_CASE_ROWS[n], *CONFLICTING_COLUMNS) for n in (0, 3, 4, 5, 6, 8, 9)
    )


def test_keeps_lowest_id_in_large_group_of_exact_and_near_duplicates(
    spark, many_partitions
):
    original = generate_text(0, 3_000)
    duplicate_rows = [
        (n, original.upper() if n % 2 else f"{original} word{n}")
        for n in range(100, 160)
    ]
    unique_rows = [(n, generate_text(n)) for n in range(1, 40)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*duplicate_rows, (99, original), *unique_rows]).repartition(5)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        *range(1, 40),
        99,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_simhash_components_query_matches_brute_force(spark, sample_dir):
    docs = read_stored_rows(sample_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_component_labels(ids, fingerprints, 3),
    )
    assert to_multiset(queries.simhash_components(spark, sample_dir)) == to_multiset(
        expected
    )
