"""Utilities to locate, broadcast and encode text with ``tokenizers`` library tokenizer files."""

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Normalizer and pre-tokenizer config of a word-level BPE tokenizer: lowercase, then split and drop whitespace.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 2_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so executors need no local copy. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def is_word_level(definition: dict) -> bool:
    """Return whether a tokenizer lowercases, splits by ``WORD_PATTERN`` and has only plain special tokens."""
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and has_plain_special_tokens(definition)
    )


def has_plain_special_tokens(definition: dict) -> bool:
    """Return whether all added tokens are free of whitespace and match verbatim at any position."""
    return all(
        token["content"].split() == [token["content"]]
        and not any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in definition["added_tokens"]
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes full texts to token ids, matching the library's output with ``add_special_tokens=False``.

    A word-level tokenizer encodes whitespace-separated words independently, so each distinct word
    is encoded once and cached. This is many times faster and produces the same ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._by_word = is_word_level(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._packed_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return [np.array(encoding.ids, np.int32) for encoding in encodings]
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        ids_per_word = pa.ListArray.from_arrays(
            words.offsets, self._look_up(words.values)
        )
        ids_per_text = pc.binary_join(ids_per_word, pa.scalar(b"", pa.large_binary()))
        return [np.frombuffer(ids, np.int32) for ids in ids_per_text.to_pylist()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as bytes. Cache eviction keeps the earliest words, which tend to be common."""
        n_cached = (
            len(self._words)
            if len(self._words) <= _CACHED_WORDS
            else _CACHED_WORDS // 2
        )
        indexed = pa.concat_arrays([self._words[:n_cached], words]).dictionary_encode()
        starts = range(n_cached, len(indexed.dictionary), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(indexed.dictionary[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        self._words = indexed.dictionary
        self._packed_ids = pa.concat_arrays([self._packed_ids[:n_cached], *new_ids])
        return self._packed_ids.take(indexed.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)) * ids.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)
