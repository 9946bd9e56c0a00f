"""Column profiles that each scan every column once, and data quality checks for the weekly history."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from hemline.functions.calendar import week_key
from hemline.operators.levels import level_counts
from hemline.operators.quantiles import QUARTILES, describe_columns
from hemline.schema import ATTRIBUTES
from hemline.sources.tables import create_small_df, union_with_label
from hemline.workspace import map_concurrently

KEY_COLUMNS = ("row_id", "id")

# 2^14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quartiles have a rank error of at most n / 10,000.
_RANK_ACCURACY = 10_000


def _classify_type(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "text"
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, BooleanType):
        return "boolean"
    return "time" if data_type.typeName().startswith(("date", "timestamp")) else "other"


def _aggregate_per_column(
    table: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], list[Column]],
) -> DataFrame:
    """Compute the metrics for all ``columns`` in a single aggregation and return one row per column."""
    structs = [
        struct(lit(name).alias("column_name"), *build_metrics(name)) for name in columns
    ]
    return table.agg(array(*structs).alias("rows")).select(inline("rows"))


def profile_tables(
    profile_fn: Callable[[DataFrame], DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results with a leading ``table_name`` column."""
    spark = next(iter(tables.values())).sparkSession
    profiles = map_concurrently(spark, profile_fn, tables.values())
    return union_with_label("table_name", **dict(zip(tables, profiles)))


def completeness(table: DataFrame) -> DataFrame:
    """Profile each column's type category and nulls, plus empty counts and lengths for strings."""

    def build_metrics(name: str) -> list[Column]:
        kind = _classify_type(table.schema[name].dataType)
        n_missing = count("*") - count(name)
        string_metrics = {
            "n_empty": (count_if(col(name) == 0), "long"),
            "min_length": (F.min(name), "int"),
            "max_length": (F.max(name), "int"),
        }
        return [
            lit(kind).alias("kind"),
            count("*").alias("n_rows"),
            n_missing.alias("n_missing"),
            try_divide(n_missing, count("*")).alias("missing_rate"),
            *(
                (metric if kind == "text" else lit(None)).cast(data_type).alias(label)
                for label, (metric, data_type) in string_metrics.items()
            ),
        ]

    lengths = {name: length(name) for name, dtype in table.dtypes if dtype == "string"}
    return _aggregate_per_column(
        table.withColumns(lengths), table.columns, build_metrics
    )


def _add_empty_column_rows(
    stats_df: DataFrame, columns: Sequence[str], count_col: str
) -> DataFrame:
    """Add a row with ``count_col`` set to 0 for each column that had no values."""
    names_df = create_small_df(
        stats_df.sparkSession, zip(columns), "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna({count_col: 0})


def cardinality(table: DataFrame) -> DataFrame:
    """Return the exact number of distinct non-null values in each column.

    Columns of the same type are unpivoted into (name, value) rows. One ``count_distinct`` per column
    would instead expand every value into a wide row with a field for each column.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in table.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    distinct_dfs = (
        table.unpivot([], names, "column_name", "value")
        .dropna()
        .distinct()
        .select("column_name")
        for names in columns_by_type.values()
    )
    counts_df = (
        reduce(DataFrame.union, distinct_dfs)
        .groupBy("column_name")
        .agg(count("*").alias("n_distinct"))
    )
    return _add_empty_column_rows(counts_df, table.columns, "n_distinct")


def approximate_cardinality(table: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def build_metrics(name: str) -> list[Column]:
        # Hash first to support all data types and to count empty strings, which the sketch would skip.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        estimate = hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))
        return [count(name).alias("n_values"), estimate.alias("approx_distinct")]

    return _aggregate_per_column(table, table.columns, build_metrics)


def numeric_summary(table: DataFrame) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles of non-key numeric columns."""
    columns = [
        field.name
        for field in table.schema
        if _classify_type(field.dataType) == "number" and field.name not in KEY_COLUMNS
    ]
    return _add_empty_column_rows(describe_columns(table, columns), columns, "n_values")


def approximate_quartiles(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count, min and max of ``columns``, with quartiles from fixed-size sketches."""

    def build_metrics(name: str) -> list[Column]:
        value = col(name).cast("double")
        quartiles = percentile_approx(value, list(QUARTILES.values()), _RANK_ACCURACY)
        return [
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            *(quartiles[index].alias(label) for index, label in enumerate(QUARTILES)),
            F.max(value).alias("max_value"),
        ]

    return _aggregate_per_column(table, columns, build_metrics)


def value_counts(
    table: DataFrame, columns: Sequence[str] = ("category", "id_season")
) -> DataFrame:
    """Count the rows for each non-null value of ``columns``."""
    return level_counts(table, columns).withColumnRenamed("n", "n_rows")


def _sturges_edges(values_df: DataFrame) -> list[float]:
    n, min_value, max_value = values_df.agg(
        count("*"), F.min("value"), F.max("value")
    ).first()
    if n == 0:
        return []
    n_bins = 1 if min_value == max_value else (n - 1).bit_length() + 1
    return [
        min_value + index * (max_value - min_value) / n_bins
        for index in range(n_bins + 1)
    ]


def histogram(
    table: DataFrame,
    column: str = "weekly_demand",
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Count values in right-closed bins; out-of-range values fall into the first or last bin.

    If ``edges`` is omitted, use ceil(log2 n) + 1 equal-width bins over the value range (Sturges' rule).
    """
    values_df = table.select(col(column).cast("double").alias("value")).dropna()
    edges = (
        _sturges_edges(values_df) if edges is None else [float(edge) for edge in edges]
    )
    bin_index = sum(((col("value") > edge).cast("int") for edge in edges[1:-1]), lit(1))
    counts_df = values_df.groupBy(bin_index.alias("bin")).agg(
        count("*").alias("n_values")
    )
    bins_df = create_small_df(
        table.sparkSession,
        [(index, *bounds) for index, bounds in enumerate(pairwise(edges), start=1)],
        "bin int, lower_edge double, upper_edge double",
    )
    return bins_df.join(counts_df, "bin", "left").fillna({"n_values": 0})


def audit_history(
    history: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Report null or duplicate weeks, null or negative demand, and inconsistent attributes per product."""
    valid_df = history.filter(col("id").isNotNull())
    week = week_key(col("year"), col("num_week_iso"))
    demand = col("weekly_demand")
    counts_df = valid_df.groupBy("id").agg(
        count("*").alias("n_rows"),
        count_if(week.isNull()).alias("n_undated"),
        count_distinct(week).alias("n_weeks"),
        (count(week) - count_distinct(week)).alias("n_surplus"),
        count_if(demand.isNull()).alias("n_null_demand"),
        count_if(demand < 0).alias("n_negative_demand"),
    )
    # String min/max needs a sort-based aggregate; hash-based deduplication first leaves few rows to sort.
    distinct_df = valid_df.select("id", *attributes).distinct()
    changing_cols = array(
        *(when(F.min(name) != F.max(name), name) for name in sorted(attributes))
    )
    changes_df = distinct_df.groupBy("id").agg(
        array_compact(changing_cols).alias("changing_attributes")
    )
    return counts_df.join(changes_df, "id")
