"""Tests for multiway differencing (Karmarkar-Karp) and sequence packing round trips."""

import heapq
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hemline.llm import packing, queries, tokenizer
from hemline.llm.differencing import balance
from hemline.llm.packing import (
    Piece,
    fit_windows,
    pack_documents,
    pack_pieces,
    piece_manifest,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    count_expected_tokens,
    make_edge_case_documents,
    count_packed_tokens,
    get_physical_plan,
    generate_text,
    read_stored_rows,
)


def reference_differencing(lengths, n_windows):
    """Compute window totals with textbook Karmarkar-Karp, storing every window of every partition."""
    partitions = [(-length, [0] * (n_windows - 1) + [length]) for length in lengths]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, first), (_, second) = heapq.heappop(partitions), heapq.heappop(partitions)
        merged = sorted(a + b for a, b in zip(first, reversed(second)))
        heapq.heappush(partitions, (merged[0] - merged[-1], merged))
    return [total for total in partitions[0][1] if total]


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@pytest.mark.parametrize("n_windows", [2, 3, 17, 80])
def test_balance_matches_reference_implementation(n_windows):
    lengths = random.Random(n_windows).sample(range(1, 10**9), 60)
    windows = balance(lengths, n_windows)
    assert sorted(total for total, _ in windows) == reference_differencing(
        lengths, n_windows
    )
    assert all(
        total == sum(lengths[index] for index in indices) for total, indices in windows
    )


def test_window_count_increases_until_all_pieces_fit():
    assert len(fit_windows(make_pieces([6] * 5), capacity=10, cut_to_fit=False)) == 5


@pytest.mark.parametrize(
    ("length", "n_windows"), [(1_025, 600), (700, 300), (512, 150)]
)
def test_unsplit_equal_length_pieces_fit_in_few_passes(monkeypatch, length, n_windows):
    balance_calls = []
    monkeypatch.setattr(
        packing,
        "balance",
        lambda lengths, n: balance_calls.append(n) or balance(lengths, n),
    )
    assert (
        len(fit_windows(make_pieces([length] * 600), capacity=2_048, cut_to_fit=False))
        == n_windows
    )
    assert len(balance_calls) <= 20


@pytest.mark.parametrize("length", [300, 700, 1_025, 1_500])
def test_splitting_equal_length_pieces_keeps_padding_low(length):
    windows = fit_windows(
        make_pieces([length] * 2_000), capacity=2_048, cut_to_fit=True
    )
    assert 2_000 * length >= 0.97 * 2_048 * len(windows)


@given(
    st.lists(st.integers(1, 150), max_size=40),
    st.integers(1, 64),
    st.booleans(),
    st.integers(1, 20),
)
def test_every_token_is_packed_exactly_once(
    lengths, capacity, cut_to_fit, pool_sequences
):
    sequences = list(
        pack_pieces(make_pieces(lengths), capacity, cut_to_fit, pool_sequences)
    )
    assert all(
        0 < sum(len(piece.ids) for piece in pieces) <= capacity for pieces in sequences
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.start == piece.ids[0] for piece in pieces)
    packed = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert packed == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHED_WORDS", 20)
    definition = Path(tokenizer.tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = tokenizer.Encoder(definition)
    reference = Tokenizer.from_str(definition)
    for seed in range(3):
        texts = [
            "",
            " ",
            generate_text(seed),
            "I'll  say<|endoftext|>it 's e \u0301 a\u00a0b\x1cc\n12",
        ]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [ids.tolist() for ids in encoded] == [
            reference.encode(text).ids for text in texts
        ]


def test_packs_edge_case_rows_losslessly_without_shuffle(
    spark, word_bpe_file, library_ids
):
    manifest_df = piece_manifest(
        pack_documents(make_edge_case_documents(spark), word_bpe_file, end_id=1),
        with_ids=True,
    )
    assert count_packed_tokens(manifest_df.collect()) == count_expected_tokens(
        EDGE_CASE_ROWS, library_ids
    )
    assert "Exchange" not in get_physical_plan(manifest_df)


@pytest.mark.parametrize(("text", "n_padding"), [("a b c", 0), ("a b c d", 11)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, word_bpe_file, library_ids, text, n_padding
):
    packed_df = pack_documents(
        documents(spark, [(1, text)]), word_bpe_file, end_id=1, pad_id=9, capacity=16
    )
    assert np.frombuffer(packed_df.first().input_ids, "<u4").tolist() == [
        *library_ids(text),
        1,
        *[9] * n_padding,
    ]


def test_packing_is_deterministic_when_task_retry_reorders_rows(spark, word_bpe_file):
    rows = [(n, generate_text(n, 5 + n % 7)) for n in range(60)]
    first, second = (
        pack_documents(
            documents(spark, input_rows).coalesce(1),
            word_bpe_file,
            end_id=1,
            capacity=64,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert first == second


def test_sequence_ids_stay_unique_when_one_task_packs_several_splits(
    spark, word_bpe_file
):
    docs = documents(spark, [(n, generate_text(n)) for n in range(12)]).repartition(3)
    sequences = pack_documents(docs, word_bpe_file, end_id=1).coalesce(1).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences) == 3


def test_empty_input_returns_no_sequences(spark, word_bpe_file):
    assert (
        piece_manifest(
            pack_documents(documents(spark, []), word_bpe_file, end_id=1)
        ).collect()
        == []
    )


def test_query_covers_all_tokens_with_low_padding(spark, sample_dir, library_ids):
    ids_by_doc = {
        doc["doc_id"]: [*library_ids(doc["text"]), 1]
        for doc in read_stored_rows(sample_dir, "documents")
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[piece.doc_id]),
        )
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def get_contiguous_length(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths[:-1])]
        return sum(lengths)

    assert all(
        get_contiguous_length(spans_by_doc[doc_id]) == len(token_ids)
        for doc_id, token_ids in ids_by_doc.items()
    )
    sequence_lengths = list(map(get_contiguous_length, spans_by_sequence.values()))
    assert max(sequence_lengths) <= 2048 and sum(
        sequence_lengths
    ) >= 0.985 * 2048 * len(sequence_lengths)
