"""A Hamming-distance self-join of 64-bit fingerprints using a Gray-ordered hierarchical index.

Neighbors in Gray order share many bits. Each index node covers a range of that order and stores the
bits common to the whole range as a mask and a pattern. A search accumulates the masked Hamming
distance as it descends and prunes a node once that exceeds the limit (Tang et al., 2015).

Fingerprints within ``d`` bits match on at least one of ``d + 1`` blocks. There is one tree per block,
built on fingerprints rotated to put that block first, and any mismatch in the leading block also prunes
the node. This limits a search to a few adjacent pages, regardless of index size.

The upper levels are DataFrames, searched with joins. The leaf pages have a fixed size, so a large
cluster of near-duplicates is spread across many tasks instead of causing skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from hemline.llm.workers import ship_library
from hemline.operators.ranking import with_position
from hemline.workspace import materialize

BITS = 64
PAGE_SIZE = 16_384

_UPPER_FAN_OUT = 16
_PAGE_FAN_OUT = 4
_FRONTIER_SIZE = 1 << 16


@dataclass(frozen=True)
class GrayIndex:
    """Materialized ``pages`` of rotated fingerprints: ``n_pages`` for each of ``max_distance + 1`` trees."""

    pages: DataFrame
    n_pages: int
    max_distance: int

    @classmethod
    def build(
        cls, fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
    ) -> "GrayIndex":
        """Build an index on the ``fingerprint`` column, which must not contain duplicates."""
        if not 0 <= max_distance < BITS:
            raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
        rotations = explode(lit(_rotation_offsets(max_distance))).alias("turn")
        rotated = expr(
            f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)"
        )
        entries = fingerprints.select("fingerprint", rotations).select(
            "turn", rotated.alias("code")
        )
        ordered = with_position(
            _with_gray_rank(entries), "position", ["turn"], ["rank"]
        )
        block_rank = shiftright("rank", BITS - _block_bits(max_distance))
        pages = materialize(
            ordered.groupBy(
                "turn", expr(f"(position - 1) div {page_size}").alias("page")
            ).agg(
                bit_and("code").alias("in_all"),
                bit_or("code").alias("in_any"),
                F.min(block_rank).alias("first_block"),
                F.max(block_rank).alias("last_block"),
                sort_array(collect_list(struct("rank", "code")))["code"].alias("codes"),
            )
        )
        return cls(pages, pages.count() // (max_distance + 1), max_distance)

    def close_pages(self) -> DataFrame:
        """Return the candidate page pairs (``turn``, ``left``, ``right``) not pruned by the upper levels."""
        spans = [1]
        while spans[-1] < self.n_pages:
            spans.append(spans[-1] * _UPPER_FAN_OUT)
        pairs = self.pages.filter(col("page") == 0).selectExpr(
            "turn", "page AS left", "page AS right"
        )
        diff_bits = expr("(left_pattern ^ right_pattern) & left_mask & right_mask")
        leading_blocks_overlap = col("left_last_block") >= col("right_first_block")
        for span in reversed(spans[:-1]):
            pairs = (
                pairs.join(self._children(span, "left"), ["turn", "left"])
                .join(self._children(span, "right"), ["turn", "right"])
                .filter(col("left_child") <= col("right_child"))
                .filter(
                    (bit_count(diff_bits) <= self.max_distance) & leading_blocks_overlap
                )
                .selectExpr("turn", "left_child AS left", "right_child AS right")
            )
        return pairs

    def _children(self, span: int, side: str) -> DataFrame:
        """Return the nodes covering ``span`` pages each, with the parent index in the column named by ``side``."""
        nodes = self.pages.groupBy(
            "turn", expr(f"page div {span}").alias(f"{side}_child")
        ).agg(
            bit_and("in_all").alias(f"{side}_pattern"),
            expr("~(bit_and(in_all) ^ bit_or(in_any))").alias(f"{side}_mask"),
            F.min("first_block").alias(f"{side}_first_block"),
            F.max("last_block").alias(f"{side}_last_block"),
        )
        return nodes.withColumn(side, expr(f"{side}_child div {_UPPER_FAN_OUT}"))

    def spanning_links(self) -> DataFrame:
        """Return (``fingerprint``, ``linked``) edges with the same connected components as all matching pairs.

        Each page pair emits at most one row per fingerprint, however many pairs are within ``max_distance``.
        """
        ship_library(self.pages.sparkSession)
        max_distance = self.max_distance

        def link_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rotation, left, right in zip(*batch.columns):
                    page_codes = (
                        page.values.to_numpy().view(np.uint64) for page in (left, right)
                    )
                    forest = _spanning_forest(
                        *page_codes, rotation.as_py(), max_distance
                    )
                    yield pa.record_batch(list(forest), ["fingerprint", "linked"])

        page_pairs = self.close_pages()
        for side in ("left", "right"):
            codes = self.pages.selectExpr(
                "turn", f"page AS {side}", f"codes AS {side}_codes"
            )
            page_pairs = page_pairs.join(codes.hint("merge"), ["turn", side])
        page_pairs = page_pairs.select("turn", "left_codes", "right_codes")
        return page_pairs.mapInArrow(link_pages, "fingerprint long, linked long")


def _block_bits(max_distance: int) -> int:
    return BITS // (max_distance + 1)


def _rotation_offsets(max_distance: int) -> list[int]:
    return [block * _block_bits(max_distance) for block in range(max_distance + 1)]


def _with_gray_rank(entries: DataFrame) -> DataFrame:
    """Add ``rank``: the position of ``code`` in the Gray sequence, offset to sort as a signed integer."""
    rank: Column = col("rank")
    ranked = entries.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return ranked.withColumn("rank", rank.bitwiseXOR(lit(-(1 << 63))))


class _TreeLevel(NamedTuple):
    """The nodes at one tree depth. Each mask selects only the common bits not covered by an ancestor."""

    masks: np.ndarray
    patterns: np.ndarray


def _build_page_tree(codes: np.ndarray) -> list[_TreeLevel]:
    """Build the tree levels for one page, ordered from the root down to the individual codes."""
    levels, and_bits, or_bits = [], codes, codes
    while len(and_bits) > 1:
        starts = np.arange(0, len(and_bits), _PAGE_FAN_OUT)
        parent_and = np.bitwise_and.reduceat(and_bits, starts)
        parent_or = np.bitwise_or.reduceat(or_bits, starts)
        parent_diff_bits = np.repeat(parent_and ^ parent_or, _PAGE_FAN_OUT)[
            : len(and_bits)
        ]
        levels.append(_TreeLevel(~(and_bits ^ or_bits) & parent_diff_bits, and_bits))
        and_bits, or_bits = parent_and, parent_or
    return [_TreeLevel(~(and_bits ^ or_bits), and_bits), *reversed(levels)]


def search_page(
    queries: np.ndarray, codes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, code) indices for pairs within ``max_distance`` that share the leading block."""
    levels = _build_page_tree(codes)
    trailing_mask = np.uint64((1 << (BITS - _block_bits(max_distance))) - 1)
    all_query_idx = np.arange(len(queries))
    stack = [
        (
            0,
            all_query_idx,
            np.zeros_like(all_query_idx),
            np.zeros(len(queries), np.uint8),
        )
    ]
    while stack:
        depth, query_idx, node_idx, distance = stack.pop()
        diff_bits = (queries[query_idx] ^ levels[depth].patterns[node_idx]) & levels[
            depth
        ].masks[node_idx]
        distance = distance + np.bitwise_count(diff_bits)
        active = np.flatnonzero(
            (distance <= max_distance) & (diff_bits <= trailing_mask)
        )
        if depth + 1 == len(levels):
            yield query_idx[active], node_idx[active]
            continue
        children = (
            node_idx[active, None] * _PAGE_FAN_OUT + np.arange(_PAGE_FAN_OUT)
        ).ravel()
        in_bounds = children < len(levels[depth + 1].masks)
        parents = np.repeat(active, _PAGE_FAN_OUT)[in_bounds]
        children = children[in_bounds]
        for start in range(0, len(children), _FRONTIER_SIZE):
            chunk = slice(start, start + _FRONTIER_SIZE)
            stack.append(
                (
                    depth + 1,
                    query_idx[parents[chunk]],
                    children[chunk],
                    distance[parents[chunk]],
                )
            )


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, rotation: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each non-root fingerprint with the minimum of its connected component within the two pages."""
    codes = np.concatenate([left, right])
    unrotated = (codes >> np.uint64(rotation)) | (codes << np.uint64(-rotation % BITS))
    fingerprints, node_ids = np.unique(unrotated.view(np.int64), return_inverse=True)
    roots = np.arange(len(fingerprints))
    for left_idx, right_idx in search_page(left, right, max_distance):
        _union_sets(roots, node_ids[left_idx], node_ids[len(left) + right_idx])
    is_non_root = roots != np.arange(len(roots))
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place; ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
