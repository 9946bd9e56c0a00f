"""Tests for feature binning, which runs once for all boosting rounds and must not change the model."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from hemline.models.bins import bin_number
from hemline.sources.tables import create_small_df
from tests.support import assert_rows

INPUT_COLUMNS = ["smooth", "lumpy", "few"]


def _make_examples(spark, seed):
    rows = [
        (
            row_id,
            a,
            None if row_id % 9 == 0 else max(0.0, b),
            row_id % 3,
            a * b + a + row_id % 3,
        )
        for row_id, (a, b) in enumerate(
            np.random.default_rng(seed).normal(size=(700, 2)).tolist()
        )
    ]
    return create_small_df(
        spark, rows, "id long, smooth double, lumpy double, few int, y double"
    )


def test_value_on_bin_edge_is_assigned_to_lower_bin(spark):
    binned_df = spark.range(8).select(
        "id", bin_number(col("id"), [1.0, 2.5, 4.0, 5.5, 6.0]).alias("bin")
    )
    assert_rows(binned_df, enumerate([0, 0, 1, 2, 2, 3, 4, 5]))
