"""Pack tokenized documents into fixed-length training sequences with little padding.

Each task packs its own partition through a bounded pool, so no text or tokens are shuffled. A document
is split into full sequences and a remainder. Pooled remainders are bin-packed into balanced windows
by multiway differencing, starting from the lower bound on the window count.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, spark_partition_id, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemline.llm.corpus import text_or_empty
from hemline.llm.differencing import balance
from hemline.llm.tokenizer import Encoder, get_encoder, broadcast_tokenizer
from hemline.llm.workers import iter_block_slices, ship_library

CAPACITY = 2_048
POOL_SEQUENCES = 1_500
# Storage dtype for token ids: ``np.frombuffer(input_ids, ID_TYPE)`` reads them without a copy.
ID_TYPE = np.dtype("<u4")

_SHORTEST_CUT = 16
_ENCODE_BYTES = 8 << 20
_SEQUENCES_PER_BATCH = 256
_IDS_PER_SPLIT = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, begin: int, end: int | None = None) -> "Piece":
        """Return the piece covering ``ids[begin:end]``."""
        return self._replace(start=self.start + begin, ids=self.ids[begin:end])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    pad_id: int = 0,
    capacity: int = CAPACITY,
    cut_to_fit: bool = True,
    pool_sequences: int = POOL_SEQUENCES,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``input_ids``, ``n_tokens`` and ``pieces``.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Duplicate
    rows are packed separately, and a null ``doc_id`` is preserved. Each piece records ``doc_id``,
    ``doc_tokens``, its ``start`` in the document, its ``length`` and its ``offset`` in the sequence.
    ``input_ids`` is a serialized ``ID_TYPE`` array, padded to ``capacity`` unless ``n_tokens`` is a power
    of two. Sequence ids are unique but not consecutive. Other columns are not read, and empty input
    produces no sequences.

    If ``cut_to_fit`` is false, only documents longer than a sequence are split, at the cost of more padding.
    Rows are sorted within each partition first, so length tie-breaking and task retries are deterministic.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    ship_library(docs.sparkSession)
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    piece_type = f"struct<doc_id:{id_type},doc_tokens:bigint,start:bigint,length:bigint,offset:bigint>"
    schema = StructType.fromDDL(
        f"sequence_id bigint, input_ids binary, n_tokens bigint, pieces array<{piece_type}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        documents = _tokenize(
            chain([first_batch], batches), get_encoder(definition.value), end_id
        )
        next_id = first_batch["split"][0].as_py() * _IDS_PER_SPLIT
        for batch in batched(
            pack_pieces(documents, capacity, cut_to_fit, pool_sequences),
            _SEQUENCES_PER_BATCH,
        ):
            rows = [
                (next_id + i, *_build_sequence(pieces, capacity, pad_id))
                for i, pieces in enumerate(batch)
            ]
            next_id += len(batch)
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    sorted_docs = docs.select(
        "doc_id", text_or_empty(docs).alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.withColumn("split", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def piece_manifest(sequences: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return one row per piece, with ``ids_crc32`` as the CRC-32 of its slice of the sequence.

    ``with_ids`` also includes that slice as ``input_ids``, in the same binary format.
    """
    pieces = sequences.select("sequence_id", "input_ids", inline("pieces"))
    ids = substring(
        "input_ids",
        col("offset") * ID_TYPE.itemsize + 1,
        col("length") * ID_TYPE.itemsize,
    )
    columns = [
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(*columns, *([ids.alias("input_ids")] if with_ids else []))


def pack_pieces(
    documents: Iterable[Piece], capacity: int, cut_to_fit: bool, pool_sequences: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, buffering up to about ``pool_sequences`` sequences at a time."""
    pool, pooled_tokens = [], 0
    for document in documents:
        remainder_start = len(document.ids) // capacity * capacity
        for begin in range(0, remainder_start, capacity):
            yield [document.part(begin, begin + capacity)]
        if remainder_start < len(document.ids):
            remainder = document.part(remainder_start)
            # Copy the ids: a view would keep the full document in memory while its remainder is buffered.
            pool.append(remainder._replace(ids=remainder.ids.copy()))
            pooled_tokens += max(len(remainder.ids), _SHORTEST_CUT)
        if pooled_tokens >= pool_sequences * capacity:
            yield from fit_windows(pool, capacity, cut_to_fit)
            pool, pooled_tokens = [], 0
    yield from fit_windows(pool, capacity, cut_to_fit)


def fit_windows(
    pieces: Sequence[Piece], capacity: int, cut_to_fit: bool
) -> list[list[Piece]]:
    """Bin-pack ``pieces`` into balanced windows, adding windows until none exceeds ``capacity``.

    With ``cut_to_fit``, a window's overflow is also split off its longest piece. Differencing relies on
    small items to balance the windows, so these splits avoid most of the extra windows.
    """
    pieces = list(pieces)
    n_windows = -(-sum(len(piece.ids) for piece in pieces) // capacity)
    if not cut_to_fit:
        n_windows = _find_window_count(
            [len(piece.ids) for piece in pieces], n_windows, capacity
        )
    while True:
        lengths = [len(piece.ids) for piece in pieces]
        windows = balance(lengths, n_windows)
        overflows = [
            (total - capacity, indices)
            for total, indices in windows
            if total > capacity
        ]
        if not overflows:
            return [[pieces[i] for i in sorted(indices)] for _, indices in windows]
        n_windows += 1
        if cut_to_fit:
            for excess, indices in overflows:
                longest = max(indices, key=lengths.__getitem__)
                if tail_length := min(
                    max(excess, _SHORTEST_CUT), lengths[longest] // 2
                ):
                    pieces.append(pieces[longest].part(lengths[longest] - tail_length))
                    pieces[longest] = pieces[longest].part(0, -tail_length)


def _find_window_count(lengths: Sequence[int], min_windows: int, capacity: int) -> int:
    """Find a window count ``n`` such that the unsplit items fit in ``n`` windows but not in ``n - 1``.

    Uses exponential search followed by binary search, because the result can be far above the lower
    bound: duplicates of a document just over half a window long need twice ``min_windows``.
    """

    def fits(n_windows: int) -> bool:
        return all(total <= capacity for total, _ in balance(lengths, n_windows))

    low, step = min_windows, 1
    while not fits(high := min_windows + step - 1):
        low, step = high + 1, 2 * step
    return bisect_left(range(high), True, low, key=fits)


def _tokenize(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    eos = np.array([end_id], np.int32)
    for batch in batches:
        for block in iter_block_slices(batch["text"], _ENCODE_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"][block].to_pylist(), encoder.encode(batch["text"][block])
            ):
                yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos]))


def _build_sequence(
    pieces: list[Piece], capacity: int, pad_id: int
) -> tuple[bytes, int, list[tuple]]:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
    padding = np.full(
        0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, np.int32
    )
    piece_metadata = [
        (piece.doc_id, piece.doc_tokens, piece.start, len(piece.ids), offset)
        for piece, offset in zip(pieces, offsets)
    ]
    ids = np.concatenate([*(piece.ids for piece in pieces), padding])
    return ids.astype(ID_TYPE).tobytes(), n_tokens, piece_metadata
