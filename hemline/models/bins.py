"""Equal-frequency binning with the same split thresholds as MLlib's tree learners."""

import sys
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from hemline.functions.literals import constant

# MLlib samples this many rows to find splits, or the square of the number of bins if that is larger.
_MIN_SAMPLE_ROWS = 10_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_cut_points(counts: pa.Table, bins: int) -> pa.Table:
    """Compute one column's bin edges as the midpoints between adjacent values closest to each target quantile."""
    sorted_counts, edges = counts.sort_by("value"), []
    values = sorted_counts["value"].to_pylist()
    cumulative_counts = np.cumsum(sorted_counts["count"].to_numpy()).tolist()
    target = stride = cumulative_counts[-1] / bins
    for index in range(1, len(values) if len(values) > bins else 0):
        if abs(cumulative_counts[index - 1] - target) < abs(
            cumulative_counts[index] - target
        ):
            edges.append(values[index - 1] / 2 + values[index] / 2)
            target += stride
    return pa.table(
        {
            "position": counts["position"][:1],
            "edges": pa.array([edges], pa.list_(pa.float64())),
        }
    )


def bin_edges(
    df: DataFrame, numeric_cols: Mapping[str, Column], bins: int
) -> dict[str, list[float]]:
    """Return ascending bin edges for the non-null ``numeric_cols`` with more than ``bins`` distinct values.

    Edges are computed from a sample of the size MLlib would use, selected by hashing ``id``.
    """
    if not numeric_cols:
        return {}
    sample_df = df.filter(
        pmod(xxhash64("id"), lit(df.count())) < max(bins**2, _MIN_SAMPLE_ROWS)
    )
    values_df = sample_df.select(
        posexplode(array(*numeric_cols.values())).alias("position", "value")
    )
    by_column = values_df.groupBy("position", "value").count().groupBy("position")
    edges = dict(
        by_column.applyInArrow(
            lambda counts: _compute_cut_points(counts, bins),
            "position int, edges array<double>",
        ).collect()
    )
    return {
        name: edges[position]
        for position, name in enumerate(numeric_cols)
        if edges[position]
    }


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of ascending ``edges`` below ``value``, found by binary search."""
    edge_array = constant(list(edges), "array<double>")
    steps = constant(
        [2**power for power in reversed(range(len(edges).bit_length()))], "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(edge_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )
