"""Tests that results spanning multiple Spark jobs can be recomputed after executor loss."""

import pytest

from hemline.llm import queries
from tests.llm.support import to_multiset


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.benchmark_leaks,
        queries.license_labels,
        queries.url_verdicts,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    expected = to_multiset(result_df)
    simulate_executor_loss(spark)
    assert expected and to_multiset(result_df) == expected
