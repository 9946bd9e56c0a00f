"""Assign image embeddings to index cells (clusters) and range-partition them by cell into balanced blocks."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, floor, least, lit, pmod, xxhash64

from hemline.functions.literals import constant
from hemline.neighbors.kernels import nearest_centres

_HASH_BUCKETS = 2**30


def nearest_cells(spark: SparkSession, centroids: np.ndarray, n: int) -> Column:
    """Return the indices of the ``n`` cells nearest to each row's vector, nearest first."""
    broadcast_centroids = spark.sparkContext.broadcast(centroids)
    search_udf = arrow_udf(
        lambda vectors: nearest_centres(vectors, broadcast_centroids.value, n),
        "array<int>",
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in inferred filters.
    return search_udf.asNondeterministic()("vector")


def block_number(cell: Column, cell_counts: Sequence[int], n_blocks: int) -> Column:
    """Return each row's block index, ordering rows by ``cell`` and then by a hash of ``id``.

    ``cell_counts[cell]`` is the cell's row count. Cells larger than one block are split across blocks.
    """
    *offsets, n_rows = accumulate(cell_counts, initial=0)
    offset, count = (
        constant(list(values), "array<long>")[cell] for values in (offsets, cell_counts)
    )
    position = offset + count * (
        pmod(xxhash64("id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )
    return least(floor(position * n_blocks / max(1, n_rows)), lit(n_blocks - 1)).cast(
        "int"
    )
