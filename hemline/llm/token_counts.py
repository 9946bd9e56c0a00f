"""Compute exact token counts without materializing tokens.

Texts are split into fixed-length chunks, regardless of word boundaries. Each chunk becomes a map from
the transducer's entry state to its exit state and emitted token count. Chunks are processed in lockstep,
and since maps compose associatively, a prefix scan gives the cumulative count at every chunk.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from hemline.llm.corpus import text_or_empty
from hemline.llm.tokenizer import broadcast_tokenizer
from hemline.llm.transducer import (
    START_STATE,
    CountingTransducer,
    check_compilable,
    get_transducer,
)
from hemline.llm.workers import code_points, apply_text_udf

CHUNK_LENGTH = 128
# To bound memory, each process clears its compiled transitions once they exceed this limit.
MAX_TRANSITIONS = 1_000_000

_LOOK_BACK = 24
_CHUNKS_PER_SCAN = 4_096


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row. No shuffle is required.

    No BOS or EOS tokens are added, and a special token appearing in a text counts as one token. Null,
    empty and blank texts have zero tokens, and long texts are not truncated. Duplicate rows and null ids
    are all counted, other columns are not read, and empty input produces no rows.

    Raises ``ValueError`` unless ``tokenizer_file`` contains a word-level BPE tokenizer.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    check_compilable(json.loads(definition.value))

    def count_batch(texts: pa.Array) -> np.ndarray:
        return count_texts(get_transducer(definition.value), texts.to_pylist())

    n_bytes = octet_length(text_or_empty(docs)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        apply_text_udf(docs, count_batch, "long").alias("n_tokens"),
    )


def count_texts(
    transducer: CountingTransducer,
    texts: Sequence[str],
    chunk_length: int = CHUNK_LENGTH,
    max_transitions: int = MAX_TRANSITIONS,
) -> np.ndarray:
    """Count the tokens in each text. ``chunk_length`` and ``max_transitions`` affect only speed and memory."""
    # Pad each text with at least one space to terminate its last word and reset to the start state.
    padded = [
        text + " " * (chunk_length - len(text) % chunk_length)
        for text in map(transducer.prepare, texts)
    ]
    chunks = code_points("".join(padded)).reshape(-1, chunk_length)
    totals = np.zeros(len(chunks) + 1, np.int64)
    state = START_STATE
    for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        if transducer.n_transitions > max_transitions:
            state = transducer.restart_at(state)
        batch = chunks[start : start + _CHUNKS_PER_SCAN]
        state, cumulative_counts = prefix_scan(
            build_state_maps(transducer, batch, state), len(batch)
        )
        totals[start + 1 : start + 1 + len(batch)] = totals[start] + cumulative_counts
    return np.diff(totals[np.cumsum([0, *map(len, padded)]) // chunk_length])


class StateMaps(NamedTuple):
    """State transition maps for consecutive chunks, with one entry per chunk and candidate entry state.

    ``following`` holds the index of the next chunk's entry for each exit state. Entry 0 starts the input.
    """

    exits: np.ndarray
    counts: np.ndarray
    following: np.ndarray


def build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> StateMaps:
    """Build each chunk's state map, covering every exit state of the previous chunk's map.

    The transducer has too many states to enumerate, but its state depends mostly on recent input, so a
    short lookback almost always predicts a chunk's entry state. Missing states are added until the maps
    are closed, which is slow only for runs such as ``aaaa...``, where the state depends on the run's start.
    """
    tails = chunks[:-1, -_LOOK_BACK:]
    before_last_word = np.logical_or.accumulate(tails[:, ::-1] == ord(" "), axis=1)[
        :, ::-1
    ]
    predicted, _ = transducer.run(
        np.full(len(tails), START_STATE), np.where(before_last_word, ord(" "), tails)
    )
    entry_states = np.concatenate([[initial_state], predicted])
    exits, counts = transducer.run(entry_states, chunks)
    unmapped = [
        (chunk, chunk + 1) for chunk in np.flatnonzero(exits[:-1] != predicted).tolist()
    ]
    exits, counts, successors = (
        exits.tolist(),
        counts.tolist(),
        [*range(1, len(chunks)), 0],
    )
    added: dict[tuple[int, int], int] = {}
    while unmapped:
        entry, chunk = unmapped.pop()
        state, count = exits[entry], 0
        successors[entry] = (
            chunk
            if state == entry_states[chunk]
            else added.setdefault((chunk, state), len(exits))
        )
        if successors[entry] < len(exits):
            continue
        for symbol in chunks[chunk].tolist():
            state, emitted = transducer.step(state, symbol)
            count += emitted
        if chunk + 1 < len(chunks):
            unmapped.append((len(exits), chunk + 1))
        exits.append(state)
        counts.append(count)
        successors.append(0)
    return StateMaps(np.array(exits), np.array(counts), np.array(successors))


def prefix_scan(maps: StateMaps, n_chunks: int) -> tuple[int, np.ndarray]:
    """Return the final state and the cumulative token count at the end of each chunk.

    Uses pointer jumping: each pass composes every map with its successor, doubling both the number of
    chunks it spans and the number of chunks whose actual entry is known.
    """
    entries = np.zeros(1, np.int64)
    prefix_sums = np.zeros(1, np.int64)
    successors, counts = maps.following, maps.counts
    while len(entries) < n_chunks:
        prefix_sums = np.concatenate([prefix_sums, prefix_sums + counts[entries]])
        entries = np.concatenate([entries, successors[entries]])
        successors, counts = successors[successors], counts + counts[successors]
    entries = entries[:n_chunks]
    return int(maps.exits[entries[-1]]), prefix_sums[:n_chunks] + maps.counts[entries]
