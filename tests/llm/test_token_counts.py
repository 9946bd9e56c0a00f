"""Tests for the token-counting transducer and its prefix scan against the tokenizer library."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemline.llm import queries
from hemline.llm.token_counts import (
    count_texts,
    count_tokens,
    prefix_scan,
    build_state_maps,
)
from hemline.llm.transducer import START_STATE, CountingTransducer
from hemline.llm.workers import code_points
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_stored_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"aeilrstvmd'' \n!.1²İΣßé\u0301\u00a0\x1c\x85中😀<>|",
    "<|endoftext|>",
    "</w>",
    "'re",
    "'ll",
    "ing",
]


@pytest.fixture(scope="module")
def machine(word_bpe_file):
    return CountingTransducer(Path(word_bpe_file).read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
        | st.text(),
        max_size=5,
    ),
    chunk_length=st.integers(1, 30),
)
def test_counts_are_independent_of_chunk_boundaries(
    machine, library_ids, texts, chunk_length
):
    assert count_texts(machine, texts, chunk_length).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_counts_match_library_for_concatenated_vocabulary_words(
    machine, library_ids, word_bpe_file
):
    vocabulary = json.loads(Path(word_bpe_file).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    words = [token.removesuffix("</w>") for token in vocabulary][::13]
    texts = [first + second for first, second in zip(words, reversed(words))]
    assert count_texts(machine, texts, 16).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_character_classes_match_library_across_unicode_planes(machine, library_ids):
    codes = [*range(0x300), *range(0x300, 0xD800, 23), *range(0xE000, 0x110000, 997)]
    texts = [f"a{chr(code)}{chr(code)}!" for code in codes]
    assert count_texts(machine, texts, 8).tolist() == [
        len(library_ids(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "text", ["a" * 20_001, "x" + "ab" * 5_000, "!" * 3_333, "ha" * 999 + "h"], ids=len
)
def test_counts_match_library_for_long_repeating_sequences(machine, library_ids, text):
    assert count_texts(machine, [text], 7).tolist() == [len(library_ids(text))]


def test_prefix_scan_matches_sequential_execution(machine):
    chunks = code_points(f"{'a' * 301} {generate_text(1)}"[:500]).reshape(-1, 5)
    state_maps = build_state_maps(machine, chunks, START_STATE)
    state, emitted_counts = START_STATE, []
    for symbol in chunks.ravel().tolist():
        state, count = machine.step(state, symbol)
        emitted_counts.append(count)
    final_state, totals = prefix_scan(state_maps, len(chunks))
    assert len(state_maps.exits) > len(chunks)
    assert (final_state, totals.tolist()) == (
        state,
        np.cumsum(emitted_counts)[4::5].tolist(),
    )


def test_evicting_cached_transitions_mid_word_preserves_counts(machine, library_ids):
    text = generate_text(2, 2_500).replace(" ", "")
    assert count_texts(machine, [text], 1, max_transitions=0).tolist() == [
        len(library_ids(text))
    ]


def test_counts_tokens_in_edge_case_rows_without_shuffle(
    spark, word_bpe_file, library_ids
):
    counts_df = count_tokens(make_edge_case_documents(spark), word_bpe_file)
    expected = (
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_multiset(counts_df) == to_multiset(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_utf8_counts_as_replacement_character(
    spark, word_bpe_file, library_ids
):
    docs_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert count_tokens(docs_df, word_bpe_file).collect() == [
        (1, 5, len(library_ids("a\ufffdb")))
    ]


def test_empty_input_returns_no_counts(spark, word_bpe_file):
    assert count_tokens(documents(spark, []), word_bpe_file).collect() == []


def test_rejects_unsupported_tokenizer(spark, byte_bpe_file):
    with pytest.raises(ValueError, match="word-level"):
        count_tokens(documents(spark, []), byte_bpe_file)


def test_token_counts_query_matches_library(spark, tiny_dir, library_ids):
    doc_counts = (
        (doc, len(library_ids(doc["text"])))
        for doc in read_stored_rows(tiny_dir, "documents")
    )
    expected = (
        (doc["doc_id"], len(doc["text"].encode()), n, n > 2048) for doc, n in doc_counts
    )
    assert to_multiset(queries.token_counts(spark, tiny_dir)) == to_multiset(expected)
