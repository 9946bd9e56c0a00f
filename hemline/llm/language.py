"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and are
interleaved, with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of all
languages that contain it. A text is assigned the language with the most hits, after correcting for each
filter's false positive rate.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col

from hemline.functions.literals import constant
from hemline.llm.corpus import text_or_empty
from hemline.llm.workers import (
    iter_block_slices,
    code_points,
    apply_text_udf,
    ship_library,
)
from hemline.workspace import materialize

UNDETERMINED = "und"

_GAP = ord(" ")
_WINDOW = 1 << 17
_COUNT_BYTES = 4 << 20
# Odd multipliers for hashing: one to mix in characters, and one for each Bloom hash function.
_MIXER = np.uint32(0x9E3779B1)
_PROBES = (0x2545F491, 0x5BD1E995)


@dataclass(frozen=True)
class LanguageFilter:
    """Per-language Bloom filters, ordered by descending training n-gram count.

    Bit ``i % 8`` of ``planes[i // 8]`` stores the filter for ``languages[i]``.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    orders: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        orders: Sequence[int] = (2, 4),
        min_freq: float = 1e-5,
        slot_bits: int = 20,
    ) -> "LanguageFilter":
        """Count n-grams in rows with a non-null ``lang`` and build one Bloom filter per language.

        An n-gram is added if its relative frequency in the language is at least ``min_freq``. This excludes
        noise from quotations and mislabeled texts, and caps each filter at ``1 / min_freq`` entries.
        The model uses ``2 ** slot_bits`` bits per language. Languages whose texts have no letters are skipped.
        """
        orders = tuple(orders)
        ship_library(train_df.sparkSession)
        texts = train_df.select(
            train_df["lang"].cast("string"), text_or_empty(train_df).alias("text")
        ).dropna()
        partial = texts.mapInArrow(
            lambda batches: _count_ngrams(batches, orders),
            "lang string, gram long, n long",
        )
        counts = materialize(partial.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
        totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
        languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
        is_frequent = (
            col("n") >= min_freq * constant(totals, "map<string,long>")[col("lang")]
        )
        lang_id = array_position(constant(languages, "array<string>"), col("lang")) - 1
        lang_ids, ngrams = map(
            np.asarray,
            counts.filter(is_frequent).select(lang_id, "gram").toArrow().columns,
        )
        planes = np.zeros((-(-len(languages) // 8), 1 << slot_bits), np.uint8)
        for slots in _slots(ngrams.astype(np.uint32), planes.shape[1]):
            np.bitwise_or.at(
                planes, (lang_ids // 8, slots), (1 << lang_ids % 8).astype(np.uint8)
            )
        return cls(tuple(languages), planes, orders)

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's Bloom filter."""
        fill_ratios = [
            (self.planes[lang_id // 8] >> lang_id % 8 & 1).mean()
            for lang_id in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** len(_PROBES)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (the corrected n-gram hit rate) for each row.

        Predictions use only the text, without truncation. The result is ``und`` with score 0 if the text is null
        or has no letters, or if the model has no languages. Ties go to the language with the most training text.
        Duplicate rows and null ids are preserved, and empty input gives empty output. No shuffle is required.
        """
        ship_library(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        result_type = "struct<lang_pred:string,score:double>"
        prediction = apply_text_udf(
            docs,
            lambda texts: broadcast_model.value.identify(texts.to_pylist()),
            result_type,
        )
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def identify(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        hits, totals = self.count_hits(texts)
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        return [
            (self.languages[lang_id], score) if n else (UNDETERMINED, 0.0)
            for lang_id, score, n in zip(
                scores.argmax(axis=1), scores.max(axis=1).clip(0, 1).tolist(), totals
            )
        ]

    def count_hits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language and its total n-gram count."""
        hits = np.zeros((len(texts), len(self.languages)), np.int64)
        totals = np.zeros(len(texts), np.int64)
        for ngrams, text_indices, offsets in _hash_ngrams(texts, self.orders):
            totals[text_indices] += np.diff(offsets, append=len(ngrams))
            probes = _slots(ngrams, self.planes.shape[1])
            masks = [
                np.bitwise_and.reduce([plane.take(slots) for slots in probes])
                for plane in self.planes
            ]
            for lang_id in range(len(self.languages)):
                is_hit = masks[lang_id // 8] >> lang_id % 8 & 1
                hits[text_indices, lang_id] += np.add.reduceat(
                    is_hit, offsets, dtype=np.int32
                )
        return hits, totals


def _slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    return [
        ngrams * np.uint32(probe) >> np.uint32(33 - n_slots.bit_length())
        for probe in _PROBES
    ]


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that maps letters to lowercase and all other code points to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _GAP for c in characters), np.uint32
    )


def _hash_ngrams(
    texts: Sequence[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of n-gram hashes, with the source text indices and each text's offset in the batch.

    An n-gram never spans multiple words, but may include the separator on either side of a word.
    """
    characters = code_points(" " + "  ".join(texts) + " " * max(orders))
    bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
    for window_start in range(0, bounds[-1], _WINDOW):
        size = min(_WINDOW, bounds[-1] - window_start)
        folded = _case_folding_table().take(
            characters[window_start : window_start + size + max(orders) - 1]
        )
        is_letter, hashes = folded != _GAP, np.zeros(size, np.uint32)
        for order in range(1, max(orders) + 1):
            hashes = (hashes ^ hashes >> 15 ^ folded[order - 1 :][:size]) * _MIXER
            if order not in orders:
                continue
            shifted = [is_letter[shift:][:size] for shift in range(order)]
            starts = np.flatnonzero(
                np.all(shifted[1:-1], axis=0) if order > 2 else np.any(shifted, axis=0)
            )
            offsets = np.searchsorted(starts, bounds - window_start)
            text_indices = np.flatnonzero(np.diff(offsets))
            if len(starts):
                yield hashes[starts], text_indices, offsets[text_indices]


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in iter_block_slices(texts, _COUNT_BYTES):
                hashes = [
                    ngrams
                    for ngrams, _, _ in _hash_ngrams(
                        texts[row_slice].to_pylist(), orders
                    )
                ]
                ngrams, counts = (
                    pa.chunked_array(hashes, pa.uint32()).value_counts().flatten()
                )
                columns = [
                    pa.repeat(lang, len(ngrams)),
                    ngrams.cast(pa.int64()),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])
