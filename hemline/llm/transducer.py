"""A word-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). A scanner therefore only needs to track a few
*hypotheses* for the current word, each made up of the last complete token, the prefix of the next
one, and a pending token count. A transducer state is the set of hypotheses plus the pre-tokenizer
state. A transition consumes one character and emits the token count that all hypotheses have reached.

As in lazy DFA regex engines, transitions are compiled on first use.
"""

import json
import math
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import normalizers

from hemline.llm.tokenizer import CONTRACTIONS, is_word_level, load_tokenizer

START_STATE = 0
# Placeholder for a special token in preprocessed text. A lone surrogate cannot occur in decoded UTF-8.
SPECIAL_TOKEN_SENTINEL = "\ud800"

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_OPEN_CONTRACTIONS = {
    word[:length] for word in CONTRACTIONS for length in range(1, len(word))
}

_SYMBOL_BITS = 21
_COUNT_BITS = 16
_INITIAL_SLOT_BITS = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# (last complete token, prefix of the next token, number of complete tokens not yet emitted)
Hypothesis = tuple[str, str, int]
_WORD_START_HYPOTHESES: list[Hypothesis] = [("", "", 0)]


def check_compilable(definition: dict) -> None:
    """Raise ``ValueError`` unless the transducer can reproduce this tokenizer's token counts exactly."""
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not is_word_level(definition)
    ):
        raise ValueError("Only lower-casing, word-level BPE tokenizers can be compiled")


class _BpeMerges:
    """Merge table that determines which tokens BPE can produce and which of them can be adjacent."""

    def __init__(self, model: dict):
        self._word_end = model["end_of_word_suffix"] or ""
        pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        alphabet = [token for token in model["vocab"] if len(token) == 1]
        self._origins = {
            char + suffix: (-1, "", "")
            for char in alphabet
            for suffix in ("", self._word_end)
        }
        seen = set(self._origins)
        if len(alphabet) != 256 or not seen <= model["vocab"].keys():
            raise ValueError(
                "The vocabulary must hold every byte, inside a word and at its end"
            )
        for rank, (left, right) in enumerate(pairs):
            if left not in seen or right not in seen:
                raise ValueError(
                    f"Merge {rank} uses a token that no earlier merge makes"
                )
            seen.add(left + right)
            if left in self._origins and self._may_follow(left, right, until=rank):
                self._origins[left + right] = (rank, left, right)
        prefixes = (
            token[:length]
            for token in self._origins
            for length in range(1, len(token) + 1)
        )
        self._token_starts = {prefix: prefix for prefix in prefixes}

    def _may_follow(self, left: str, right: str, until: float = math.inf) -> bool:
        """Return whether ``right`` is a token and no merge ranked before ``until`` joins it to ``left``.

        Undoes the merges of both tokens in reverse order, which visits every pair that was adjacent
        at their boundary, along with the rank up to which it stayed adjacent.
        """
        if right not in self._origins:
            return False
        while left and self._ranks.get((left, right), math.inf) >= until:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, until = left_suffix, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the one at the boundary wins the tie.
                right, until = right_prefix, right_rank + 1
            else:
                return True
        return not left

    def read(self, hypotheses: list[Hypothesis], byte_chars: str) -> list[Hypothesis]:
        """Advance the current word's hypotheses over ``byte_chars``, which has one character per byte."""
        for char in byte_chars:
            extended, completed = [], []
            for last_token, prefix, pending in hypotheses:
                if prefix := self._token_starts.get(prefix + char):
                    extended.append((last_token, prefix, pending))
                    if not completed and self._may_follow(last_token, prefix):
                        completed.append((prefix, "", pending + 1))
            hypotheses = extended + completed
        return hypotheses

    def finish(self, hypotheses: list[Hypothesis]) -> int:
        """Return the number of tokens left to emit if the word ends here."""
        for last_token, prefix, pending in hypotheses:
            if prefix and self._may_follow(last_token, prefix + self._word_end):
                return pending + 1
        return 0


class CountingTransducer:
    """Counts tokens with a transition table from (state id, character) to (next state id, token count)."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        check_compilable(config)
        self._merges = _BpeMerges(config["model"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        config["model"] |= {"vocab": {}, "merges": []}
        self._front_end = load_tokenizer(json.dumps(config | {"added_tokens": []}))
        self._describe = lru_cache(maxsize=1 << 16)(self._describe)
        self.step = lru_cache(maxsize=1 << 12)(self.step)
        self._forget()

    def _forget(self) -> None:
        self._states = [(_SPACE, "", *_WORD_START_HYPOTHESES[0])]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._keys = np.full(1 << _INITIAL_SLOT_BITS, -1, np.int64)
        self._arcs = np.zeros_like(self._keys)
        self.n_transitions = 0
        self.step.cache_clear()

    def restart_at(self, state: int) -> int:
        """Clear all compiled transitions and return the new id of ``state``."""
        state_data = self._states[state]
        self._forget()
        return self._number(state_data)

    def prepare(self, text: str) -> str:
        """Replace special tokens with ``SPECIAL_TOKEN_SENTINEL`` and NFC-normalize the text between them."""
        return SPECIAL_TOKEN_SENTINEL.join(
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else normalizers.NFC().normalize_str(part)
            )
            for part in self._specials.split(text)
        )

    def _describe(self, char: str) -> list[tuple[str, int, str]]:
        """Lowercase ``char`` and return (character, class, bytes) tuples, using the tokenizer's own tables."""
        split = self._front_end.pre_tokenizer.pre_tokenize_str
        char_info = []
        for lower in self._front_end.normalizer.normalize_str(
            char.replace(SPECIAL_TOKEN_SENTINEL, " ")
        ):
            if pre_tokens := split(lower):
                char_class = _LETTER if len(split("a" + lower)) == 1 else _OTHER
                char_info.append(
                    (
                        lower,
                        _DIGIT if len(split(lower * 2)) == 2 else char_class,
                        pre_tokens[0][0],
                    )
                )
            else:
                char_info.append((lower, _SPACE, ""))
        return char_info

    def _number(self, state_data: tuple) -> int:
        state_id = self._numbers.setdefault(state_data, len(self._states))
        if state_id == len(self._states):
            self._states.append(state_data)
        return state_id

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        """Compile the transition on code point ``symbol`` and return the next state and emitted token count.

        A state holds the character class of the current pre-token, the characters buffered because they
        may start a contraction, and the hypotheses for the current pre-token.
        """
        char_class, buffer, *flat = self._states[state]
        hypotheses, emitted = list(zip(flat[::3], flat[1::3], flat[2::3])), int(
            symbol == ord(SPECIAL_TOKEN_SENTINEL)
        )
        read = self._merges.read
        finish = self._merges.finish
        for char, next_class, byte_chars in self._describe(chr(symbol)):
            if buffer + char in CONTRACTIONS:
                emitted = emitted + finish(read(_WORD_START_HYPOTHESES, buffer + char))
                buffer = ""
                continue
            if buffer and buffer + char in _OPEN_CONTRACTIONS:
                buffer += char
                continue
            if buffer == "'":
                char_class, hypotheses = _OTHER, read(_WORD_START_HYPOTHESES, buffer)
            elif buffer:
                emitted += finish(read(_WORD_START_HYPOTHESES, "'"))
                char_class, hypotheses = _LETTER, read(
                    _WORD_START_HYPOTHESES, buffer[1:]
                )
            buffer = ""
            if next_class != char_class or char_class == _DIGIT:
                emitted, hypotheses = (
                    emitted + finish(hypotheses),
                    _WORD_START_HYPOTHESES,
                )
                if char == "'":
                    char_class, buffer = _SPACE, char
                    continue
            char_class, hypotheses = next_class, read(hypotheses, byte_chars)
        min_pending = min(pending for _, _, pending in hypotheses)
        flat = chain.from_iterable(
            (token, prefix, pending - min_pending)
            for token, prefix, pending in hypotheses
        )
        return self._number((char_class, buffer, *flat)), emitted + min_pending

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final state and token count of each row of ``chunks``, vectorized across rows."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            self._make_room(len(states))
            arcs = self._arcs[
                self._slots((states << _SYMBOL_BITS) | symbols, self._compile)
            ]
            counts += arcs & ((1 << _COUNT_BITS) - 1)
            states = arcs >> _COUNT_BITS
        return states, counts

    def _compile(self, keys: np.ndarray) -> list[int]:
        self.n_transitions += len(keys)
        transitions = (
            self.step(*divmod(key, 1 << _SYMBOL_BITS)) for key in keys.tolist()
        )
        return [state << _COUNT_BITS | emitted for state, emitted in transitions]

    def _slots(
        self, keys: np.ndarray, compute_arcs: Callable[[np.ndarray], Sequence[int]]
    ) -> np.ndarray:
        """Find the hash table slots of ``keys`` by linear probing, inserting missing keys via ``compute_arcs``."""
        mask = len(self._keys) - 1
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - mask.bit_length())
        ).view(np.int64)
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved):
            missing = unresolved[self._keys[slots[unresolved]] < 0]
            if len(missing):
                empty_slots, first_indices = np.unique(
                    slots[missing], return_index=True
                )
                self._arcs[empty_slots] = compute_arcs(keys[missing[first_indices]])
                self._keys[empty_slots] = keys[missing[first_indices]]
                unresolved = unresolved[
                    self._keys[slots[unresolved]] != keys[unresolved]
                ]
            slots[unresolved] = (slots[unresolved] + 1) & mask
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
        return slots

    def _make_room(self, n_additional: int) -> None:
        while 3 * (self.n_transitions + n_additional) > len(self._keys):
            occupied = self._keys >= 0
            keys = self._keys[occupied]
            arcs = self._arcs[occupied]
            self._keys = np.full(2 * len(occupied), -1, np.int64)
            self._arcs = np.zeros_like(self._keys)
            self._arcs[self._slots(keys, np.zeros_like)] = arcs


@lru_cache(maxsize=1)
def get_transducer(definition: str) -> CountingTransducer:
    """Return the per-process transducer, whose compiled transitions are reused across tasks."""
    return CountingTransducer(definition)
