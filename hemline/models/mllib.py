"""Helpers for MLlib tree models: feature vector assembly, partitioning and node extraction."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, transform

from hemline.functions.numbers import finite_or_null
from hemline.models.bins import bin_edges, bin_number
from hemline.workspace import materialize, new_scratch_path

# Sentinel for missing values. It sorts below all valid values, so a single split can isolate it.
MISSING_SENTINEL = -1e300

# Task sizing in values (rows x features): the amount that takes as long to process as scheduling one
# task, and the maximum that one task should cache.
_TASK_OVERHEAD_VALUES = 50_000
_MAX_TASK_VALUES = 100_000_000


def _fill_missing(number: Column) -> Column:
    return coalesce(finite_or_null(number.cast("double")), lit(MISSING_SENTINEL))


@dataclass(frozen=True)
class TreeInputs:
    """Assembles numeric columns into the null-free feature vector that MLlib trees require.

    ``elements`` maps array columns to their element names. ``arities`` maps unordered categorical columns,
    encoded from 0, to their cardinality. Columns in ``edges`` are replaced by their bin index.
    """

    columns: list[str]
    elements: dict[str, list[str]]
    arities: dict[str, int]
    edges: dict[str, list[float]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        arities: Mapping[str, int] | None = None,
    ) -> "TreeInputs":
        """Infer array element names from each column's ``names`` metadata, falling back to position."""
        array_cols = [
            name
            for name, dtype in df.select(*columns).dtypes
            if dtype.startswith("array")
        ]
        size_rows = df.select(*map(F.size, array_cols)).head(1)
        if not size_rows:
            raise ValueError("There are no rows to train on")
        elements = {
            name: df.schema[name].metadata.get("names")
            or [f"{name}_{index}" for index in range(size)]
            for name, size in zip(array_cols, size_rows[0])
        }
        return cls(
            list(columns),
            elements,
            {name: n for name, n in (arities or {}).items() if n > 1},
        )

    def binned(self, df: DataFrame, max_bins: int) -> "TreeInputs":
        """Return a copy with precomputed bin edges for numeric columns with over ``max_bins`` distinct values.

        Each MLlib fit shuffles and sorts the distinct feature values to compute bins. That takes longer
        than training one tree, so repeated small fits on the same ``df`` should compute them only once.
        """
        numeric_cols = [
            name
            for name in self.columns
            if name not in self.elements and name not in self.arities
        ]
        return replace(
            self,
            edges=bin_edges(
                df, {name: _fill_missing(col(name)) for name in numeric_cols}, max_bins
            ),
        )

    def _number(self, name: str) -> Column:
        value = _fill_missing(col(name))
        return (
            bin_number(value, self.edges[name]).cast("double")
            if name in self.edges
            else value
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [
            name
            for column in self.columns
            for name in self.elements.get(column, [column])
        ]

    @cached_property
    def vector(self) -> Column:
        """The ``features`` vector column, with the metadata MLlib uses to identify categorical features."""
        attributes = {"numeric": [], "nominal": []}
        for index, name in enumerate(self.names):
            if name in self.arities:
                attributes["nominal"].append(
                    {"idx": index, "num_vals": self.arities[name]}
                )
            else:
                attributes["numeric"].append({"idx": index})
        attr_metadata = (
            {"attrs": {kind: attrs for kind, attrs in attributes.items() if attrs}}
            if self.arities
            else {}
        )
        feature_arrays = (
            (
                transform(name, _fill_missing)
                if name in self.elements
                else array(self._number(name))
            )
            for name in self.columns
        )
        attr_group = {**attr_metadata, "num_attrs": len(self.names)}
        return array_to_vector(concat(*feature_arrays)).alias(
            "features", metadata={"ml_attr": attr_group}
        )


def training_set(
    df: DataFrame,
    inputs: TreeInputs,
    key_cols: Sequence[str],
    *columns: Column | str,
    min_task_rows: int = 1,
) -> DataFrame:
    """Materialize ``features`` and ``columns``, partitioned for iterative tree training.

    Each level of each tree is one pass over the data. More partitions reduce compute time but add scheduling
    overhead, so the optimal count scales with the square root of the data size. Memory permitting, each task
    gets at least ``min_task_rows`` rows. Rows are partitioned and sorted by the unique key ``key_cols``, so
    seeded sampling is reproducible on any cluster.
    """
    n_rows = df.count()
    n_values = n_rows * len(inputs.names)
    target_partitions = min(
        math.isqrt(n_values // _TASK_OVERHEAD_VALUES), n_rows // min_task_rows
    )
    n_partitions = max(2, target_partitions, math.ceil(n_values / _MAX_TASK_VALUES))
    sorted_df = df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    return materialize(sorted_df.select(inputs.vector, *columns))


def node_table(spark: SparkSession, model: MLWritable) -> DataFrame:
    """Return the nodes of a tree or tree ensemble. Saves the model first, as PySpark only exposes them on disk."""
    path = new_scratch_path(spark, "trees")
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data")
    return nodes_df.select("nodeData.*") if "nodeData" in nodes_df.columns else nodes_df
