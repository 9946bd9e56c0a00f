"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from hemline.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``links`` is an undirected edge list with two non-null columns and may contain duplicates. The
    number of iterations is logarithmic in component size, and each iteration is checkpointed.
    Adjacency lists are never collected: minima are partially aggregated before each shuffle, then
    joined back with simple joins so that adaptive query execution (AQE) can split skewed nodes across tasks.
    """
    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    # Materialize because AQE does not split a skewed join that reads directly from an aggregation.
    return materialize(
        edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = edges.join(_min_neighbors(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbors(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).count() == 0
