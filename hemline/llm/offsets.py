"""Encode a full text in one pass into token ids and their character offsets."""

import json
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from hemline.llm.tokenizer import has_plain_special_tokens, load_tokenizer

# The characters with Unicode's White_Space property.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(f"[{_SPACE}]+[^{_SPACE}]*|[^{_SPACE}]+")
_PLAIN_WORD = re.compile(" [A-Za-z]+")
# The character that represents a space in a byte-level vocabulary.
_SPELLED_SPACE = "Ġ"

_CACHED_WORDS = 250_000
_LONGEST_CACHED_WORD = 48


class Tokens(NamedTuple):
    """Token ids and their code point offsets. Tokens that split a character each span the full character."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def is_byte_level(definition: dict) -> bool:
    """Return whether tokens map directly to the input bytes and never cross a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and has_plain_special_tokens(definition)
    )


class OffsetEncoder:
    """Produces the same ids and offsets as ``tokenizers``, with ``special_tokens`` appended to the vocabulary.

    Offset tracking dominates the library's encoding time. For byte-level tokenizers, offsets are derived
    from token lengths instead, and ids are cached per word because they do not depend on context.
    """

    def __init__(self, definition: str, special_tokens: Sequence[str] = ()):
        # A post-processor may trim whitespace from the offsets, which would leave gaps between tokens.
        self._tokenizer = load_tokenizer(
            json.dumps(json.loads(definition) | {"post_processor": None})
        )
        self._tokenizer.add_special_tokens(list(special_tokens))
        config = json.loads(self._tokenizer.to_str())
        self._token_bytes = _token_bytes(config) if is_byte_level(config) else None
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._word_ids = _WordIdCache(self._tokenizer)

    def encode(self, text: str) -> Tokens:
        """Tokenize ``text`` without adding BOS or EOS tokens."""
        if self._token_bytes is None:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            spans = np.fromiter(
                chain.from_iterable(encoding.offsets), np.int32
            ).reshape(-1, 2)
            return Tokens(np.array(encoding.ids, np.int32), *spans.T.copy())
        words = chain.from_iterable(
            map(_SPACED_WORD.findall, self._special.split(text))
        )
        ids = np.frombuffer(b"".join(map(self._word_ids.__getitem__, words)), np.int32)
        lengths = self._token_bytes[ids]
        ends = lengths.cumsum(dtype=np.int32)
        if text.isascii():
            return Tokens(ids, ends - lengths, ends)
        cumulative_chars = (np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10).cumsum(
            dtype=np.int32
        )
        return Tokens(
            ids, cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]
        )


class _WordIdCache(dict[str, bytes]):
    """A bounded cache that maps words to their token ids, serialized as bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._encode(word)).tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_CACHED_WORD:
            self[word] = ids
        return ids

    def _encode(self, word: str) -> list[int]:
        # Fast path: most words need no pre-tokenization, and calling the model directly costs a third as much.
        if _PLAIN_WORD.fullmatch(word):
            return [
                token.id for token in self._model.tokenize(_SPELLED_SPACE + word[1:])
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _token_bytes(definition: dict) -> np.ndarray:
    """Build a lookup table from token id to byte length. The vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode())
        for token in definition["added_tokens"]
    }
    table = np.zeros(max(sizes) + 1, np.int32)
    table[list(sizes)] = list(sizes.values())
    return table


@lru_cache(maxsize=1)
def get_offset_encoder(
    definition: str, special_tokens: tuple[str, ...]
) -> OffsetEncoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return OffsetEncoder(definition, special_tokens)
