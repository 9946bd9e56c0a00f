"""Tests for the license join against a brute-force comparison of every block with every template."""

import random
from itertools import pairwise

import pytest

from hemline.llm import queries, queries_sql
from hemline.llm.licenses import TEMPLATES, LicenseTemplate, block_stride, scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql_rows,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)


def find_matches_brute_force(text, templates, threshold):
    bigrams = list(pairwise(text.split()))
    for template in templates:
        template_bigrams = set(pairwise(template.text.split()))
        stride = block_stride(template)
        for start in range(0, len(bigrams), stride):
            containment = len(
                template_bigrams & set(bigrams[start : start + 2 * stride])
            ) / len(template_bigrams)
            if containment >= threshold:
                yield start, template.label, containment


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, assert_native, threshold):
    rng = random.Random(3)

    def generate_words(n):
        return " ".join(rng.choices("abcdefgh", weights=range(1, 9), k=n))

    templates = [
        LicenseTemplate(f"t{size}", generate_words(size))
        for size in (2, 3, 6, 11, 16, 30, 60)
    ]
    templates.append(LicenseTemplate("absent", "never seen a b"))
    docs = [
        (n, f"{generate_words(rng.randrange(150))} {rng.choice(templates[:-1]).text}")
        for n in range(60)
    ]
    result_df = assert_native(
        scan_licenses(documents(spark, docs), templates, {}, threshold)
    )
    expected = [
        (n, *match)
        for n, text in docs
        for match in find_matches_brute_force(text, templates, threshold)
    ]
    assert to_multiset(
        (row.doc_id, *notice) for row in result_df.collect() for notice in row.notices
    ) == to_multiset(expected)


def test_notice_matches_only_its_own_label_at_any_offset(spark):
    cases = [(template, offset) for template in TEMPLATES for offset in range(0, 64, 3)]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)} {template.text.upper().replace(' ', '\n * ')} {generate_text(0, 9)}",
        )
        for doc_id, (template, offset) in enumerate(cases)
    ]
    results = scan_licenses(documents(spark, docs)).orderBy("doc_id").collect()
    assert [(row.labels, row.score) for row in results] == [
        ([template.label], 1.0) for template, _ in cases
    ]


def test_reworded_notice_scores_by_containment_and_scattered_words_score_zero(spark):
    reworded = "Permission is hereby granted, free of charge, to every person obtaining a copy of this software"
    result_df = scan_licenses(
        documents(spark, [(1, reworded), (2, "all the rights were reserved")])
    )
    assert result_df.orderBy("doc_id").select("labels", "score").collect() == [
        (["mit"], 13 / 15),
        ([], 0.0),
    ]


def test_scans_every_edge_case_row(spark):
    dual_license_text = f"{generate_text(1, 60_000)} CC BY-NC; under the MIT license, cc by nc. under the mİt license"
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (7, dual_license_text), (None, dual_license_text)]
        )
    )
    actual = (
        (row.doc_id, tuple(row.places), tuple(row.labels))
        for row in scan_licenses(docs).collect()
    )
    expected_matches = ((60_000, "cc-by-nc"), (60_003, "mit"), (60_007, "cc-by-nc")), (
        "cc-by-nc",
        "mit",
    )
    assert to_multiset(actual) == to_multiset(
        [
            *((doc_id, (), ()) for doc_id, _ in EDGE_CASE_ROWS),
            (7, *expected_matches),
            (None, *expected_matches),
        ]
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_sql_and_adds_labels(spark, tiny_dir):
    labelled_df = queries.license_labels(spark, tiny_dir)
    assert_matches_sql_rows(labelled_df, queries_sql.LICENSE_PHRASES, tiny_dir)
    pairs = labelled_df.select("base_labels", "labels").collect()
    assert all(
        set(base.split(",")) - {""} <= set(labels.split(",")) for base, labels in pairs
    )
    assert any(base != labels for base, labels in pairs)
