"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hemline.llm.chat import audit_examples, format_conversations, span_mask
from hemline.llm.chat_template import ChatTemplate
from hemline.sources.tables import create_small_df
from tests.llm.support import to_multiset, generate_text, with_conflicting_columns

TEMPLATE = ChatTemplate()
MARKER_INJECTION_TEXTS = st.lists(
    st.sampled_from([*TEMPLATE.markers, *"\\[]<>/s\n", "INST"]), max_size=6
).map("".join)

# Listed in the expected output order.
EDGE_CASE_TURNS = [
    (1, None, "system", "no turn number"),
    (1, 0, "user", "[REPLY]yes</s> <|endoftext|>"),
    (1, 1, "assistant", " é😀中 </s>[INST] \\ \n"),
    (1, 2, "assistant", "twice"),
    (1, 2, "assistant", "twice"),
    (1, 2, "user", "a tie"),
    (2, 0, None, None),
    (2, 1, "tool[/ROLE]", "<"),
    (2, 2, "assistant", ""),
    (3, 5, "assistant", generate_text(1, 30_000)),
    (None, 0, "assistant", "no conversation"),
]


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def compute_transcript_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.role_markers)) | MARKER_INJECTION_TEXTS,
            MARKER_INJECTION_TEXTS,
        ),
        max_size=4,
    )
)
def test_turns_round_trip_with_markers_injected_in_text_or_role(turns):
    rendered, spans = TEMPLATE.render(turns)
    assert list(TEMPLATE.parse(rendered)) == turns
    assert [TEMPLATE.unescape(rendered[start:end]) for start, end in spans] == [
        text for _, text in turns
    ]


def test_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError, match="bracketed"):
        ChatTemplate({"user": ("<<U>>", "<U>")})


@given(
    st.lists(st.integers(1, 4), max_size=12),
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))),
)
def test_span_mask_marks_overlapping_tokens(lengths, spans):
    ends = np.cumsum(lengths, dtype=int)
    starts = ends - np.array(lengths, int)
    expected = [
        any(max(a, start) < min(b, end) for a, b in spans)
        for start, end in zip(starts, ends)
    ]
    assert span_mask(starts, ends, spans).tolist() == expected


@pytest.mark.parametrize("closing", ["", "</s>"])
def test_loss_mask_selects_assistant_replies(spark, byte_bpe_file, closing):
    rows = EDGE_CASE_TURNS[:6]
    example = format_conversations(
        make_turns_df(spark, rows), byte_bpe_file, learn_closing_marker=bool(closing)
    ).first()
    tokenizer = Tokenizer.from_file(byte_bpe_file)
    first_special_id = tokenizer.token_to_id("<|endoftext|>")
    tokenizer.add_special_tokens(TEMPLATE.markers)
    loss_text = tokenizer.decode(
        list(compress(example.input_ids, example.loss_mask)), skip_special_tokens=False
    )
    assert loss_text == "".join(
        TEMPLATE.escape(row[3]) + closing for row in rows if row[2] == "assistant"
    )
    assert (
        tokenizer.decode(example.input_ids, skip_special_tokens=False) == example.text
    )
    assert sum(token >= first_special_id for token in example.input_ids) == 1 + 2 * len(
        rows
    )


def test_edge_case_turns_round_trip_in_deterministic_order(spark, byte_bpe_file):
    shuffled_df = with_conflicting_columns(
        make_turns_df(spark, EDGE_CASE_TURNS[::-1])
    ).repartition(3)
    audit_df = audit_examples(format_conversations(shuffled_df, byte_bpe_file))
    assert to_multiset(audit_df.drop("formatted_chars")) == to_multiset(
        compute_transcript_digests(EDGE_CASE_TURNS)
    )


def test_splits_oversized_conversation_losslessly(
    spark, byte_bpe_file, many_partitions
):
    rows = [
        (7, n, ("user", "assistant")[n % 2], generate_text(n, 20)) for n in range(300)
    ] + EDGE_CASE_TURNS[:6]
    unsplit_df = format_conversations(make_turns_df(spark, rows), byte_bpe_file)
    split_df = format_conversations(
        make_turns_df(spark, rows), byte_bpe_file, part_bytes=2_000
    )
    (example,), parts = (
        df.filter("conv_id = 7").orderBy("part").collect()
        for df in (unsplit_df, split_df)
    )
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 2_300
    for column in ("text", "input_ids", "loss_mask"):
        assert [value for part in parts for value in part[column]] == list(
            example[column]
        )
    assert to_multiset(audit_examples(split_df)) == to_multiset(
        audit_examples(unsplit_df)
    )


def test_empty_input_returns_no_examples(spark, byte_bpe_file):
    assert (
        audit_examples(
            format_conversations(make_turns_df(spark, []), byte_bpe_file)
        ).collect()
        == []
    )
