"""Check that skew-handling operators split large groups and match their naive equivalents."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from hemline.operators import lookup
from hemline.operators.lookup import Lookup
from hemline.operators.quantiles import describe
from hemline.operators.ranking import with_position, with_running_total
from hemline.sources.tables import create_small_df
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from([None, 1, 2, 2, 2]), st.integers(-9, 9)), min_size=20
    )
)
def test_running_totals_carry_across_partitions(spark, entries):
    rows = [(key, position, weight) for position, (key, weight) in enumerate(entries)]
    totals, expected = Counter(), []
    for key, position, weight in rows:
        totals[key] += weight
        expected.append((key, position, weight, totals[key]))
    df = create_small_df(spark, rows[::-1], "key int, position int, weight int")
    assert_rows(
        with_running_total(df, "total", col("weight"), ["key"], ["position"]), expected
    )


def test_single_group_is_ranked_across_multiple_partitions(spark):
    df = spark.range(4000).withColumn("key", lit("everything"))
    ranked_df = with_position(df, "position", ["key"], ["id"])
    assert ranked_df.filter(col("position") != col("id") + 1).isEmpty()
    partition_counts_df = ranked_df.groupBy(spark_partition_id()).agg(
        count_distinct("position").alias("n")
    )
    assert max(row.n for row in partition_counts_df.collect()) < 2000


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("aaab"), st.integers(-20, 20)),
        min_size=1,
        max_size=60,
    )
)
def test_quartiles_match_numpy(spark, rows):
    expected = []
    for key in {key for key, _ in rows}:
        values = np.array([value for row_key, value in rows if row_key == key], float)
        stddev = values.std(ddof=1) if len(values) > 1 else None
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        expected.append((key, len(values), values.mean(), stddev, *quantiles))
    df = create_small_df(
        spark, [*rows, ("a", None), ("none", None)], "key string, x double"
    )
    assert_rows(describe(df, "key", "x"), expected)


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)


def test_large_lookup_salts_hot_key_instead_of_broadcasting(spark, nothing_is_small):
    name_lookup = Lookup.of(
        create_small_df(spark, [(1, "hot")], "key int, name string"), "key"
    )
    joined_df = name_lookup.attach(
        spark.range(4000).withColumn("key", lit(1)), spread_by=col("id")
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count("name").alias("n")
    )
    sizes = [row.n for row in partition_counts_df.collect()]
    assert sum(sizes) == 4000 and max(sizes) < 2000
    assert (
        "Broadcast"
        not in partition_counts_df._jdf.queryExecution().executedPlan().toString()
    )
