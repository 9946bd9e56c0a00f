"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, spark_partition_id, struct
from xxhash import xxh64_intdigest

from hemline.llm.components import connected_components
from hemline.llm.corpus import row_key, drop_rows_by_key
from hemline.llm.gray_index import BITS, PAGE_SIZE, GrayIndex
from hemline.llm.workers import apply_text_udf
from hemline.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(utf8: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: each bit is set if over half of the shingle hashes set it.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are weighted by
    frequency. A text shorter than one shingle is treated as a single shingle; one with no words returns zero.
    """
    words = utf8.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if all of its
    ids are null. Null, empty and blank texts have fingerprint zero and are matched like any other. Long
    texts are not truncated, duplicate rows are preserved, other columns are not read, and empty input
    produces no rows. ``page_size`` does not affect the result.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, page_size)
    return members.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the minimum id is kept. Ties are broken by a hash of the text, and then arbitrarily.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance, PAGE_SIZE)
    is_canonical = (col("key") == col("keeper")).alias("stays")
    key_counts = members.groupBy("key", is_canonical).count()
    duplicate_keys = materialize(key_counts.filter(~col("stays") | (col("count") > 1)))
    canonical_docs = drop_rows_by_key(docs, duplicate_keys.filter(~col("stays")))
    if duplicate_keys.filter("stays").count() == 0:
        return canonical_docs
    # This shuffles the texts, so it only runs when a canonical row's key is itself duplicated.
    keyed_docs = canonical_docs.select(
        row_key(canonical_docs).alias("key"), struct("*").alias("row")
    )
    return keyed_docs.dropDuplicates(["key"]).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``keeper``, the key of its group's canonical row.

    Fingerprints are deduplicated before the search. To avoid skew, results are joined back on fingerprint
    and input partition, so no join key has more rows of a large group than one input partition held.
    """

    def hash_batch(texts: pa.Array) -> list[int]:
        return [
            fingerprint(utf8, shingle_words)
            for utf8 in texts.cast(pa.large_binary()).to_pylist()
        ]

    hashed = docs.select(
        row_key(docs).alias("key"),
        apply_text_udf(docs, hash_batch, "long").alias("fingerprint"),
    )
    hashed = materialize(hashed.withColumn("split", spark_partition_id()))
    nulls_last = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )

    edges = GrayIndex.build(nodes, max_distance, page_size).spanning_links()
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    components = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    # Materialize so that AQE can split the skewed partition of a large component in the next join.
    canonical_keys = materialize(
        components.groupBy("root").agg(F.min("first")["key"].alias("keeper"))
    )
    assignments = components.join(canonical_keys, "root").select(
        "fingerprint", "keeper"
    )
    salted_assignments = (
        hashed.select("fingerprint", "split")
        .distinct()
        .join(assignments, "fingerprint")
    )
    return hashed.join(salted_assignments, ["fingerprint", "split"]).select(
        "key", "fingerprint", "keeper"
    )
