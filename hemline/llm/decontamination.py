"""Benchmark contamination detection using only DataFrame functions.

A document contains an item if it includes a given fraction of the item's distinct word shingles. Items are
short and documents can be long, so their Jaccard similarity may be tiny, and no single MinHash length
suits all pairs. As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size, here by
powers of two, and the signature length for each pair of partitions is derived from their size bounds.

Signatures are bottom-k MinHashes: the k smallest shingle hashes under one hash function. An item's
signature is long enough to include the three smallest hashes it shares with any document that contains
it. A document's signature misses one of those with probability below ``miss_probability``. Candidate pairs
with three matching hashes are then verified against the actual shingles, so there are no false positives.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from hemline.llm.corpus import (
    prepare_join_side,
    let,
    row_key,
    ceil_fraction,
    text_or_empty,
    drop_rows_by_key,
)
from hemline.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_MIN_SIGNATURE_MATCHES = 3
_N_PARTITIONS = 31
# The Bloom filter applied before the index join has 2 ** this 64-bit words, regardless of benchmark size.
_FILTER_WORD_BITS = 20


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds benchmark items in documents by word shingle containment.

    Words are lowercased runs of letters and digits, so punctuation and whitespace are ignored. A text with
    fewer than ``shingle_words`` words forms a single shingle, so an item that short matches only documents
    consisting of the same words. Null texts and texts without words never match, on either side.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id`` and ``containment`` for every item found in a document.

        ``benchmark`` must have ``item_id`` and ``text`` columns. Both inputs are deduplicated by id and
        text. Null ids are preserved, and the threshold is inclusive. Long texts are not truncated,
        other columns are not read, and the result is empty if either input is empty.
        """
        return self._matches(docs, benchmark).select(
            "key.doc_id", "item.item_id", "containment"
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows that contain no benchmark item, preserving duplicates, null ids and all columns."""
        return drop_rows_by_key(docs, self._matches(docs, benchmark))

    def signature_share(self, item_partition: int) -> float:
        """Return the fraction of a document's hashes needed to detect the smallest items in a size partition."""
        overlap = max(1, math.ceil(self.threshold * 2**item_partition - 1e-9))
        insufficient_counts = range(min(_MIN_SIGNATURE_MATCHES, overlap))
        low, high = 0.0, 1.0
        for _ in range(40):
            mid = (low + high) / 2
            miss_prob = sum(
                math.comb(overlap, n) * mid**n * (1 - mid) ** (overlap - n)
                for n in insufficient_counts
            )
            low, high = (mid, high) if miss_prob > self.miss_probability else (low, mid)
        return high

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = self._items(benchmark)
        texts = docs.select(
            row_key(docs).alias("key"), text_or_empty(docs).alias("text")
        )
        candidates = prepare_join_side(self._candidates(texts, items))
        verified = self._overlaps(texts, items, candidates).filter(
            col("count") >= col("needed")
        )
        return verified.select(
            "key", "item", (col("count") / col("size")).alias("containment")
        )

    def _overlaps(
        self, texts: DataFrame, items: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return the ``count`` of shared shingles per candidate pair, with the item's ``size`` and ``needed``.

        Each document is shingled once and joined to all of its candidate items on document key and shingle.
        This avoids skew when one document contains a whole benchmark or one item appears in many documents.
        """
        candidate_shingles = candidates.join(
            prepare_join_side(items.drop("hashes")), "item"
        ).select(
            "key",
            "item",
            "needed",
            F.size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        # explode_outer stops the optimizer from adding a non-empty filter that would shingle each text again.
        shingle = explode_outer(self._shingles(col("text"), _join_words)).alias(
            "shingle"
        )
        doc_df = texts.join(candidates, "key", "left_semi").select("key", shingle)
        item_df = items.select(explode("shingles").alias("shingle"))
        doc_df = _prefilter_signatures(
            *(df.withColumn("hash", xxhash64("shingle")) for df in (doc_df, item_df))
        )
        shared = candidate_shingles.join(
            doc_df.drop("hash").distinct().hint("merge"),
            ["key", "shingle"],
            "left_semi",
        )
        return shared.groupBy("key", "item", "needed", "size").count()

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return each distinct ``item`` with its ``shingles``, sorted ``hashes`` and minimum overlap (``needed``)."""
        text = col("text")
        items = benchmark.select(
            "item_id", text_or_empty(benchmark).alias("text")
        ).distinct()
        items = items.filter(text.rlike(WORD_PATTERN)).select(
            struct("item_id", xxhash64(text).alias("text_hash")).alias("item"),
            self._shingles(text, _join_words).alias("shingles"),
            sort_array(self._shingles(text, xxhash64)).alias("hashes"),
        )
        return materialize(
            items.withColumn(
                "needed", ceil_fraction(F.size("shingles"), self.threshold)
            )
        )

    def _candidates(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Return the (``key``, ``item``) candidate pairs with enough matching signature hashes."""
        fractions = lit(
            [self.signature_share(partition) for partition in range(_N_PARTITIONS)]
        )
        min_matches = least(lit(_MIN_SIGNATURE_MATCHES), col("needed"))
        index = prepare_join_side(
            items.select(
                explode(
                    F.slice(
                        "hashes", 1, F.size("shingles") - col("needed") + min_matches
                    )
                ).alias("hash"),
                "item",
                "needed",
                min_matches.alias("agreements"),
                get(fractions, _size_partition(F.size("shingles"))).alias("share"),
            )
        )
        max_fraction = index.agg(F.max("share")).first()[0] or 0.0

        def build_sketch(hashes: Column) -> Column:
            size_bound = F.pow(2, _size_partition(F.size(hashes)) + 1)
            signature = F.slice(
                sort_array(hashes), 1, ceil(size_bound * max_fraction).cast("int")
            )
            return array(
                struct(size_bound.alias("size_bound"), signature.alias("signature"))
            )

        sketches = texts.select(
            "key", inline(let(self._shingles(col("text"), xxhash64), build_sketch))
        )
        signatures = sketches.select(
            "key", "size_bound", posexplode_outer("signature").alias("rank", "hash")
        )
        return (
            _prefilter_signatures(signatures, index)
            .join(index, "hash")
            .filter(col("size_bound") >= col("needed"))
            .filter(col("rank") < col("size_bound") * col("share"))
            .groupBy("key", "item", "agreements")
            .count()
            .filter(col("count") >= col("agreements"))
            .select("key", "item")
        )

    def _shingles(self, text: Column, combine: Callable[..., Column]) -> Column:
        """Return the distinct shingles of ``text``, each built by ``combine``. Short shingles are null-padded."""

        def build_shingles(words: Column) -> Column:
            starts = sequence(
                lit(0), greatest(F.size(words) - self.shingle_words, lit(0))
            )
            offsets = range(self.shingle_words)
            return transform(
                starts,
                lambda start: combine(
                    *(get(words, start + offset) for offset in offsets)
                ),
            )

        return array_distinct(
            let(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), build_shingles)
        )


def _prefilter_signatures(signatures: DataFrame, index: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop most hashes absent from ``index``, reducing the shuffle when it is large."""
    word_index = expr(f"shiftright(hash, 18) & {(1 << _FILTER_WORD_BITS) - 1}").alias(
        "word"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = broadcast(
        index.groupBy(word_index).agg(bit_or(bitmask).alias("set_bits"))
    )
    probed = signatures.select("*", word_index).join(bloom_filter, "word")
    return probed.filter(col("set_bits").bitwiseAND(bitmask) == bitmask).select(
        signatures.columns
    )


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _size_partition(size: Column) -> Column:
    """Return the partition p that covers set sizes from 2**p to 2**(p + 1) - 1."""
    return length(F.bin(size)) - 1
