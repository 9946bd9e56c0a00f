"""Tests that token IDs and offsets match the ``tokenizers`` library on full synthetic texts."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hemline.llm import offsets
from hemline.llm.offsets import OffsetEncoder, is_byte_level
from tests.llm.support import generate_text

MARKERS = ["<s>", "</s>", "[INST]", "[INST]!", "[RÖLE]"]
FRAGMENTS = [
    *MARKERS,
    "<|endoftext|>",
    "'s",
    "'ll",
    "  ",
    "word",
    *" \n\t\r\x1c\x85\xa0\u180e\u2003\u3000'1.é😀中<[",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


def make_reference_assertion(definition):
    encoder = OffsetEncoder(definition, MARKERS)
    reference = Tokenizer.from_str(definition)
    reference.add_special_tokens(MARKERS)

    def assert_matches_reference(text):
        tokens = encoder.encode(text)
        expected = reference.encode(text, add_special_tokens=False)
        assert tokens.ids.tolist() == expected.ids
        assert (
            list(zip(tokens.starts.tolist(), tokens.ends.tolist())) == expected.offsets
        )

    return assert_matches_reference


@pytest.fixture(scope="module")
def definition(byte_bpe_file):
    return Path(byte_bpe_file).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def assert_agrees(definition):
    assert is_byte_level(json.loads(definition))
    return make_reference_assertion(definition)


@settings(max_examples=1_000, deadline=None)
@given(text=TEXTS)
def test_derived_offsets_match_reference(assert_agrees, text):
    assert_agrees(text)


def test_word_boundaries_match_reference(assert_agrees):
    assert_agrees(
        "".join(
            f".{character}. {character}  a" for character in map(chr, range(0x3100))
        )
    )


def test_matches_reference_with_long_words_and_full_cache(assert_agrees, monkeypatch):
    monkeypatch.setattr(offsets, "_CACHED_WORDS", 50)
    assert_agrees(f"{generate_text(1, 2_000)} {'é' * 5_000}{' ' * 5_000}")


def test_offsets_match_reference_with_normalizer(definition):
    lowercase_config = json.loads(definition) | {"normalizer": {"type": "Lowercase"}}
    assert not is_byte_level(lowercase_config)
    assert_matches_reference = make_reference_assertion(json.dumps(lowercase_config))
    for text in ("", "<s>[INST]İSTANBUL  Ünï 中文</s>"):
        assert_matches_reference(text)
