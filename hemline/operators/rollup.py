"""Aggregate weekly rows to one row per product.

"First" always means the lowest ``row_id``. Every aggregate here is partially aggregated before
the shuffle, so even a heavily skewed product shuffles only one row per task.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct

from hemline.functions.numbers import total
from hemline.schema import ATTRIBUTES

_FIRST_VALUE_COLUMNS = (*ATTRIBUTES, "year")
_SUM_COLUMNS = ("n_rows", "demand_total", "weekly_sales")

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    sum_columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to every product's first row and the rows with its first non-null values.

    The totals of ``sum_columns`` are stored in the product's first row; its other rows get zero.
    """
    for batch in filter(len, batches):
        sort_indices = pc.sort_indices(
            batch, [("id", "ascending"), ("row_id", "ascending")]
        ).to_numpy()
        ids = batch["id"].to_numpy(zero_copy_only=False)[sort_indices]
        _, group_starts, group_ids = np.unique(
            ids, return_index=True, return_inverse=True
        )
        keep_mask = np.zeros(len(batch), bool)
        keep_mask[group_starts] = True
        for name in columns:
            non_null_indices = np.flatnonzero(
                np.asarray(batch[name].is_valid())[sort_indices]
            )
            keep_mask[
                non_null_indices[np.diff(group_ids[non_null_indices], prepend=-1) > 0]
            ] = True
        result = batch.take(sort_indices[keep_mask])
        for name in sum_columns:
            values = (
                batch[name].fill_null(0).to_numpy(zero_copy_only=False)[sort_indices]
            )
            sums = np.zeros_like(values)
            sums[group_starts] = np.add.reduceat(values, group_starts)
            field = batch.field(name)
            result = result.set_column(
                batch.schema.get_field_index(name),
                field,
                pa.array(sums[keep_mask], field.type),
            )
        yield result


def _preaggregate(
    panel: DataFrame, columns: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate weekly rows, preserving first values of ``columns`` and totals of ``sum_columns``.

    Spark uses sort-based aggregation for strings. An image embedding takes kilobytes and repeats
    every week, which costs nothing in Parquet but gigabytes in that sort, so duplicates are dropped
    batch by batch. This is a no-op unless ``columns`` includes ``image_embedding``.
    """
    if "image_embedding" not in columns:
        return panel
    totals_schema = panel.agg(*(total(name).alias(name) for name in sum_columns)).schema
    passthrough_columns = list(dict.fromkeys(["id", "row_id", *columns]))
    widened_columns = (col(field.name).cast(field.dataType) for field in totals_schema)
    df = panel.filter(col("id").isNotNull()).select(
        *passthrough_columns, *widened_columns
    )
    return df.mapInArrow(
        lambda batches: _preaggregate_batches(batches, columns, sum_columns), df.schema
    )


def _aggregate_by_product(panel: DataFrame, *aggregates: Column) -> DataFrame:
    return panel.filter(col("id").isNotNull()).groupBy("id").agg(*aggregates)


def _row_id_column_name(name: str) -> str:
    return f"{name}_row_id"


def _first_value(name: str) -> Column:
    return expr(
        f"min_by(`{name}`, row_id) FILTER (WHERE `{name}` IS NOT NULL) AS `{name}`"
    )


def _first_non_null_row_id(name: str) -> Column:
    return expr(
        f"min(row_id) FILTER (WHERE `{name}` IS NOT NULL) AS `{_row_id_column_name(name)}`"
    )


def past_products(panel: DataFrame, columns: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Return each product's ``id``, total ``demand``, and first non-null value of each of ``columns``."""
    preaggregated_df = _preaggregate(
        panel.withColumn("_demand", col("weekly_demand")), columns, ["_demand"]
    )
    return _aggregate_by_product(
        preaggregated_df, total("_demand").alias("demand"), *map(_first_value, columns)
    )


def get_first_product_rows(
    panel: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each product's first row, including any nulls, with its total ``demand``."""
    products_df = _aggregate_by_product(
        _preaggregate(
            panel.withColumn("_demand", col("weekly_demand")), columns, ["_demand"]
        ),
        min_by(struct(*columns), "row_id").alias("first"),
        total("_demand").alias("demand"),
    )
    return products_df.select("id", "first.*", "demand")


def build_partial_rollup(panel: DataFrame) -> DataFrame:
    """Build a mergeable rollup of weekly rows that tracks the source ``row_id`` of each first value."""
    counted_df = panel.withColumn("n_rows", lit(1))
    return _aggregate_by_product(
        _preaggregate(
            counted_df,
            _FIRST_VALUE_COLUMNS,
            ["n_rows", "weekly_demand", "weekly_sales"],
        ),
        total("n_rows").alias("n_rows"),
        total("weekly_demand").alias("demand_total"),
        total("weekly_sales").alias("weekly_sales"),
        *map(_first_value, _FIRST_VALUE_COLUMNS),
        *map(_first_non_null_row_id, _FIRST_VALUE_COLUMNS),
    )


def merge_rollups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two partial rollups into one. Argument order does not matter."""
    return _aggregate_by_product(
        left.unionByName(right),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        *(
            min_by(name, _row_id_column_name(name)).alias(name)
            for name in _FIRST_VALUE_COLUMNS
        ),
        *(
            F.min(name).alias(name)
            for name in map(_row_id_column_name, _FIRST_VALUE_COLUMNS)
        ),
    )


def finalize_rollup(partial_rollup: DataFrame) -> DataFrame:
    """Select each product's row count, totals, attributes and first year from a partial rollup."""
    return partial_rollup.select("id", *_SUM_COLUMNS, *_FIRST_VALUE_COLUMNS)


def product_table(panel: DataFrame) -> DataFrame:
    """Aggregate the full history to one row per product."""
    return finalize_rollup(build_partial_rollup(panel))
