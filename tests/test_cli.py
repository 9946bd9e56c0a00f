"""End-to-end CLI tests, from CSV inputs to published results."""

import pandas as pd
import pytest

from hemline import cli
from hemline.jobs.product_store import read_product_table
from hemline.queries import lookalikes_sql, products_sql, scores_sql
from hemline.sources.tables import get_input_paths
from tests.support import assert_matches_sql, run_sql


def _run_cli(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def _export_as_csv(data_dir, output_dir, decimal):
    statements = {
        "history.csv": "SELECT * EXCLUDE (row_id, loaded_at) FROM weekly_panel ORDER BY row_id",
        "catalogue.csv": "SELECT * FROM new_products",
    }
    for name, statement in statements.items():
        export_pdf = run_sql(statement, data_dir).to_pandas(integer_object_nulls=True)
        export_pdf.rename(columns={"id": "ID"}).to_csv(
            output_dir / name, sep=";", decimal=decimal, index=False
        )
    return [output_dir / name for name in statements]


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert (
        exc_info.value.code == 0
        and f"usage: hemline {command}" in capsys.readouterr().out
    )


def test_backtest_from_csv_matches_backtest_from_tables(spark, tiny_dir, tmp_path):
    history_path, _ = _export_as_csv(tiny_dir, tmp_path, ".")
    run = _run_cli(spark, "backtest-photos", history_path, tmp_path / "out")
    assert_matches_sql(run.results, lookalikes_sql.IMAGE_KNN_BACKTEST, tiny_dir)
    assert run.metrics["pct_under"] + run.metrics["pct_over"] == pytest.approx(100)


def test_blends_plans_generated_from_csv(spark, tiny_dir, tmp_path):
    input_paths = _export_as_csv(tiny_dir, tmp_path, ",")
    output_dir = tmp_path / "plans"
    photo_run = _run_cli(spark, "plan-from-photos", *input_paths, output_dir)
    assert_matches_sql(photo_run.plan, lookalikes_sql.KNN_PRODUCTION_PLAN, tiny_dir)
    model_run = _run_cli(
        spark, "plan", *input_paths, output_dir, "--boosting-rounds", 2, "--log-target"
    )
    plans_pdf = pd.concat(run.plan.toPandas() for run in (photo_run, model_run))
    blended_pdf = _run_cli(spark, "blend", output_dir, output_dir).plan.toPandas()
    assert dict(zip(blended_pdf.id, blended_pdf.production)) == dict(
        plans_pdf.groupby("id").production.sum() // 2
    )


def test_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    history_path = get_input_paths(tiny_dir).history
    default_run = _run_cli(spark, "backtest-photos", history_path, tmp_path)
    custom_run = _run_cli(
        spark,
        "backtest-photos",
        history_path,
        tmp_path,
        "--share",
        0.6,
        "--search",
        "approximate",
    )
    assert custom_run.results.count() > default_run.results.count()
    assert custom_run.path.endswith("v000002")


def test_runs_query_by_name_and_rejects_unknown_names(spark, tiny_dir, tmp_path):
    result_df = _run_cli(
        spark, "query", "inventory_metrics", tiny_dir, tmp_path / "scores"
    )
    assert_matches_sql(result_df, scores_sql.INVENTORY_METRICS, tiny_dir)
    with pytest.raises(ValueError, match="choose from .*inventory_metrics"):
        _run_cli(spark, "query", "inventory", tiny_dir, tmp_path / "other")


def test_update_products_is_idempotent(spark, awkward_dir, tmp_path):
    command = (
        "update-products",
        get_input_paths(awkward_dir).history,
        "week 1",
        tmp_path,
    )
    assert [_run_cli(spark, *command) for _ in range(2)] == [True, False]
    assert_matches_sql(
        read_product_table(spark, str(tmp_path)),
        products_sql.PRODUCT_ROLLUP,
        awkward_dir,
    )
