"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hemline.jobs import (
    analysis,
    backtests,
    exploration,
    model_inputs,
    planning,
    preparation,
    product_store,
    weekly_models,
)
from hemline.models.boosting import BoostingParams
from hemline.models.forecaster import NotTrainedError
from hemline.neighbors.approximate import approximate_neighbors
from hemline.neighbors.search import exact_neighbors
from hemline.session import build_session
from hemline.sources.exports import DECIMAL_COMMA, DECIMAL_POINT, LOSSLESS_DIALECT
from hemline.streaming import folders

COMMANDS: dict[str, Callable] = {
    "ingest-history": preparation.ingest_history,
    "ingest-catalogue": preparation.ingest_catalogue,
    "update-products": product_store.update_product_table,
    "explore": exploration.explore,
    "query": analysis.run_query,
    "clean-history": preparation.export_clean_history,
    "clean-catalogue": preparation.export_clean_catalogue,
    "prune-sparse": preparation.prune_sparse_attributes,
    "split": preparation.split_history,
    "features": model_inputs.export_features,
    "indicators": model_inputs.export_indicators,
    "wide-design": model_inputs.export_wide_design,
    "backtest": backtests.backtest_demand_model,
    "backtest-photos": backtests.backtest_photo_forecast,
    "backtest-absolute": backtests.backtest_absolute_loss,
    "train": planning.train_demand_model,
    "plan": planning.plan_production,
    "plan-with-model": planning.plan_with_saved_model,
    "plan-from-photos": planning.plan_from_photos,
    "plan-from-folds": planning.plan_from_fold_log,
    "blend": planning.blend_saved_plans,
    "weekly-linear": weekly_models.cross_validate_linear,
    "weekly-tree": weekly_models.select_tree,
    "weekly-study": weekly_models.compare_weekly_models,
    "weekly-forecast": weekly_models.forecast_weekly_demand,
    "weekly-forecast-tree": weekly_models.forecast_with_tuned_tree,
    "weekly-forecast-linear": weekly_models.forecast_with_linear_model,
    "follow-exports": folders.follow_exports,
    "follow-totals": folders.watch_product_totals,
    "follow-series": folders.watch_category_series,
    "follow-catalogue": folders.follow_catalogue,
    "follow-scores": folders.watch_forecast_log,
}

_OPTION_CHOICES = {
    "dialect": {
        "decimal-comma": DECIMAL_COMMA,
        "decimal-point": DECIMAL_POINT,
        "cleaned": LOSSLESS_DIALECT,
    },
    "search": {"exact": exact_neighbors, "approximate": approximate_neighbors},
}

_HELP = {
    "history_path": "weekly history: a Parquet table, or a semicolon CSV file or folder",
    "catalogue_path": "new products: a Parquet table, or a semicolon CSV file or folder",
    "output_dir": "folder that gains this run's results",
    "output_path": "where to write; must not exist yet",
    "export_path": "a semicolon CSV file, or a folder of them",
    "model_path": "folder of the saved model",
    "data_dir": "folder with the Parquet tables that hemline.schema declares",
    "load_name": "name by which a repeat of this load is recognised",
    "plans": "a folder of plans, or plan files with the base first",
    "dialect": "how CSV input spells numbers; folders written by the clean- commands are recognised",
    "forecast_log": "Parquet table of earlier models' out-of-fold forecasts, to use as further inputs",
    "dense": "write one 0/1 column per indicator",
    "boosting_shrink_first_tree": "apply the rate to the first tree of a fixed-length fit too; slower",
    "depth": "levels of each tree",
    "search": "how look-alikes are found",
    "share": "share of the products to hold out",
    "exact": "hold out exactly that share, instead of deciding for each product alone",
    "k": "number of look-alikes to average",
    "size": "number of latest plans to blend from a folder",
    "fold_key": "column that decides a row's fold: row_id or id",
    "every": "polling interval, such as '1 minute'; without it, catch up and stop",
}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    kwargs = {"default": default, "help": _HELP.get(name, name.replace("_", " "))}
    if isinstance(default, BoostingParams):
        for field in fields(default):
            _add_option(parser, f"boosting_{field.name}", getattr(default, field.name))
        return
    if name in _OPTION_CHOICES:
        labels_by_value = {
            value: label for label, value in _OPTION_CHOICES[name].items()
        }
        kwargs.update(
            choices=list(labels_by_value.values()), default=labels_by_value[default]
        )
    elif isinstance(default, bool):
        kwargs.update(action=argparse.BooleanOptionalAction)
    elif isinstance(default, tuple):
        kwargs.update(nargs="+")
    elif default is not None:
        kwargs.update(type=type(default))
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="hemline", description="Forecast demand, plan production."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is not parameter.empty:
                _add_option(subparser, parameter.name, parameter.default)
            else:
                nargs = "+" if parameter.name == "plans" else None
                subparser.add_argument(
                    parameter.name, nargs=nargs, help=_HELP.get(parameter.name)
                )
    return parser


def _resolve_argument(parameter: inspect.Parameter, parsed_args: dict) -> object:
    if isinstance(parameter.default, BoostingParams):
        overrides = {
            field.name: parsed_args[f"boosting_{field.name}"]
            for field in fields(BoostingParams)
        }
        return replace(parameter.default, **overrides)
    value = parsed_args[parameter.name]
    return (
        _OPTION_CHOICES[parameter.name][value]
        if parameter.name in _OPTION_CHOICES
        else value
    )


def run(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run a parsed command to completion and return the job's result."""
    job = COMMANDS[args.command]
    result = job(
        spark,
        **{p.name: _resolve_argument(p, vars(args)) for p in _get_job_parameters(job)},
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hemline").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            run(spark, args)
        except (OSError, ValueError, NotTrainedError, AnalysisException) as error:
            parser.exit(1, f"hemline: {error}\n")
