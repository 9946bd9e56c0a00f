"""Format conversations as training examples with rendered text, token ids and an offset-aligned loss mask."""

import hashlib
import json
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemline.llm.chat_template import ChatTemplate
from hemline.llm.corpus import prepare_join_side, text_or_empty
from hemline.llm.offsets import get_offset_encoder
from hemline.llm.tokenizer import broadcast_tokenizer
from hemline.llm.workers import BLOCK_BYTES, ship_library
from hemline.operators.ranking import with_running_total

# About a million tokens: larger than a model's context window, but small enough to encode in one call.
PART_BYTES = 1 << 21

_TURN_OVERHEAD_BYTES = 16
_EXAMPLE_SCHEMA = """part bigint, is_whole boolean, text string, input_ids array<int>, token_starts array<int>,
    token_ends array<int>, loss_mask array<boolean>"""
_PARSED_EXAMPLE_SCHEMA = "part bigint, is_whole boolean, n_turns bigint, transcript string, learned string, n_chars bigint"
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns_df: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate | None = None,
    loss_roles: Collection[str] = ("assistant",),
    learn_closing_marker: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Build one example per ``conv_id`` in ``turns_df``, which must also have ``turn``, ``role`` and ``text``.

    Each conversation is rendered in full and tokenized once. An example contains ``text``, ``input_ids``,
    token offsets in ``token_starts`` and ``token_ends``, and a ``loss_mask`` that is true for the content
    tokens of ``loss_roles``. Template markers are appended to the vocabulary as special tokens.

    Conversations larger than ``part_bytes`` are split at turn boundaries so that no task holds one in full.
    Their rows have ``is_whole`` false, and concatenating them in ``part`` order gives the same text, ids and mask.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Null roles and texts are
    treated as empty, duplicate rows are kept as repeated turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input produces no examples.
    """
    tokenizer_json = broadcast_tokenizer(turns_df.sparkSession, tokenizer_file)
    special_tokens = [
        token["content"]
        for token in json.loads(tokenizer_json.value)["added_tokens"]
        if token["special"]
    ]
    template = ChatTemplate((template or ChatTemplate()).role_markers, special_tokens)

    def build_examples(conversations: Iterable[tuple]) -> Iterator[tuple]:
        encoder = get_offset_encoder(tokenizer_json.value, tuple(template.markers))
        for conv_id, part, is_whole, turns in conversations:
            text, spans = template.render(
                map(itemgetter("role", "text"), turns), begin=part == 0
            )
            ids, starts, ends = encoder.encode(text)
            loss_spans = [
                (start, end + learn_closing_marker)
                for turn, (start, end) in zip(turns, spans)
                if turn["role"] in loss_roles
            ]
            yield conv_id, part, is_whole, text, ids, starts, ends, span_mask(
                starts, ends, loss_spans
            )

    grouped_turns = _assign_parts(turns_df, part_bytes).groupBy(
        "conv_id", "part", "is_whole"
    )
    conversations_df = grouped_turns.agg(
        sort_array(collect_list(struct("turn", "role", "text")))
    )
    return _map_conversations(conversations_df, build_examples, _EXAMPLE_SCHEMA)


def span_mask(
    starts: np.ndarray, ends: np.ndarray, spans: Iterable[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any of ``spans``. ``starts`` and ``ends`` must be sorted."""
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if start < end:
            mask[
                ends.searchsorted(start, side="right") : starts.searchsorted(
                    end, side="left"
                )
            ] = True
    return mask


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Compute digests per ``conv_id`` from the formatted examples alone, for comparison with the source.

    ``turns_sha256`` hashes role, newline, text, newline for all ``n_turns`` turns. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask. ``formatted_chars`` is the rendered length.
    """
    template = template or ChatTemplate()

    def parse_examples(parts: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, part, is_whole, text, starts, ends, mask in parts:
            turns = [f"{role}\n{content}\n" for role, content in template.parse(text)]
            mask_runs = np.flatnonzero(
                np.diff(mask, prepend=False, append=False)
            ).reshape(-1, 2)
            loss_text = "".join(
                template.unescape(text[starts[first] : ends[stop - 1]])
                for first, stop in mask_runs
            )
            yield conv_id, part, is_whole, len(turns), "".join(turns), loss_text, len(
                text
            )

    input_df = examples_df.select(
        "conv_id", "part", "is_whole", "text", "token_starts", "token_ends", "loss_mask"
    )
    parts_df = _map_conversations(
        input_df, parse_examples, _PARSED_EXAMPLE_SCHEMA
    ).withColumn("loss_chars", length("learned"))
    # Hash unsplit conversations here, so that only the text of split ones is shuffled to be hashed in order.
    for name in ("transcript", "learned"):
        parts_df = parts_df.withColumn(
            name, when(col("is_whole"), sha2(name, 256)).otherwise(col(name))
        )
    return _map_conversations(
        parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _compute_digests,
        _DIGEST_SCHEMA,
    )


def _compute_digests(ordered_parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(ordered_parts, itemgetter(0)):
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        totals = np.zeros(3, np.int64)
        for (
            _,
            _,
            is_whole,
            n_turns,
            transcript,
            loss_text,
            n_chars,
            loss_chars,
        ) in parts:
            turns_hasher.update(transcript.encode())
            loss_hasher.update(loss_text.encode())
            totals += n_turns, loss_chars, n_chars
        hashes = (
            (transcript, loss_text)
            if is_whole
            else (turns_hasher.hexdigest(), loss_hasher.hexdigest())
        )
        yield conv_id, totals[0], hashes[0], totals[1], hashes[1], totals[2]


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``is_whole`` and a zero-based ``part`` to each turn, splitting only oversized conversations."""
    role = coalesce(turns_df["role"].cast("string"), lit(""))
    normalized_df = turns_df.select(
        "conv_id", "turn", role.alias("role"), text_or_empty(turns_df).alias("text")
    )
    turn_bytes = octet_length("role") + octet_length("text") + _TURN_OVERHEAD_BYTES
    sizes_df = normalized_df.groupBy(col("conv_id").alias("oversized")).agg(
        F.sum(turn_bytes).alias("size")
    )
    oversized_df = prepare_join_side(
        sizes_df.where(col("size") > part_bytes).select("oversized")
    )
    unsplit_df = normalized_df.withColumns(
        {"part": lit(0).cast("long"), "is_whole": lit(True)}
    )
    if oversized_df.count() == 0:
        return unsplit_df
    join_condition = col("conv_id").eqNullSafe(col("oversized"))
    split_df = normalized_df.join(oversized_df, join_condition, "left_semi")
    split_df = with_running_total(
        split_df, "part", turn_bytes, ["conv_id"], ["turn", "role", "text"]
    )
    split_df = split_df.withColumns(
        {"part": floor((col("part") - turn_bytes) / part_bytes), "is_whole": lit(False)}
    )
    return unsplit_df.join(oversized_df, join_condition, "left_anti").unionByName(
        split_df
    )


def _map_conversations(
    df: DataFrame, map_fn: Callable[[Iterable], Iterable], schema_ddl: str
) -> DataFrame:
    """Stream rows as tuples through ``map_fn``, which yields ``conv_id`` and the columns in ``schema_ddl``."""
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(
        f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema_ddl}"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in map_fn(
            row for batch in batches for row in zip(*map(_iter_values, batch.columns))
        ):
            buffer.append(row)
            buffer_size += sum(len(value) for value in row if isinstance(value, str))
            if buffer_size >= BLOCK_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(map_batches, output_schema)


def _iter_values(column: pa.Array) -> Iterator:
    """Iterate over an Arrow column as Python values. Lists of primitives are yielded as NumPy arrays."""
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return (value.values.to_numpy(zero_copy_only=False) for value in column)
    return (value.as_py() for value in column)
