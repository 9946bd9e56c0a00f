"""Physical plan tests for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from hemline.queries import exploration, features, lookalikes, plans, products, scores


@pytest.fixture
def plan_of(spark, tiny_dir, capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(query):
        query(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (features.calendar_features, 0),
        (features.one_hot_indicators, 0),
        (features.label_encode, 0),
        (products.product_rollup, 1),
        (products.holdout_catalogue, 1),
        (exploration.category_weekly_series, 1),
        (lookalikes.similar_past_products, 2),
        (features.training_features, 3),
    ],
)
def test_shuffle_count(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (scores.inventory_metrics, "id:bigint,weekly_demand:double"),
        (exploration.seasonal_profile, "num_week_iso:int,weekly_demand:double"),
        (features.color_features, "row_id:bigint,color_name:string,color_rgb:string"),
    ],
)
def test_history_scan_prunes_unused_columns(plan_of, query, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(query)


def test_plan_file_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [In(file_name" in plan_of(plans.plan_key_check)


def test_top_k_applies_partial_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(scores.costliest_forecast_misses)
    )
