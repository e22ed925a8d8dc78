"""The command line: the forecasting jobs, the streaming jobs, and any query by name."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loadloom import plans
from loadloom.boosting.settings import (
    FINAL_SETTINGS,
    ROLLING_SETTINGS,
    SEASONAL_SETTINGS,
    Settings,
)
from loadloom.defaults import HOLDOUT_CUTOFF, HORIZON, OUTLIER_FLOOR_MW
from loadloom.functions.date_text import parse_moment
from loadloom.operators.features import (
    CALENDAR_FEATURES,
    ROLLING_FEATURES,
    YEARLY_FEATURES,
)
from loadloom.operators.splits import RowFolds
from loadloom.plans import forecast, holdout, ingest, saved_models, streams, tuning
from loadloom.session import build_session
from loadloom.sources.csv_tables import INPUT_FORMATS, open_readings
from loadloom.sources.folders import Folder, publishing
from loadloom.sources.scratch import releasing_scratch

Query = Callable[[SparkSession, str], DataFrame]

_OPTIONS = {
    "input": {"help": "file or folder of readings"},
    "landing": {
        "help": "folder of meter files with zone_id=<n> and file_id=<n> in their names"
    },
    "model": {"help": "folder of saved trees"},
    "data": {"help": "folder with the input tables"},
    "inbox": {
        "help": "folder to watch; files arrive in a subfolder named after their table"
    },
    "output": {"help": "folder for the results"},
    "--format": {
        "choices": INPUT_FORMATS,
        "default": "parquet",
        "help": "format of the readings",
    },
    "--cutoff": {
        "type": parse_moment,
        "default": HOLDOUT_CUTOFF,
        "help": "where the test range starts",
    },
    "--floor": {
        "type": float,
        "default": OUTLIER_FLOOR_MW,
        "help": "drop readings at or below this many MW",
    },
    "--horizon-days": {
        "type": int,
        "default": HORIZON.days,
        "help": "how far to forecast",
    },
    "--folds": {
        "type": int,
        "default": RowFolds.count,
        "help": "number of walk-forward folds",
    },
    "--test-size": {
        "type": int,
        "default": RowFolds.test_size,
        "help": "rows tested per fold",
    },
    "--gap": {
        "type": int,
        "default": RowFolds.gap,
        "help": "rows left out between training and test",
    },
    "--max-trees": {
        "type": int,
        "help": "fit at most this many trees instead of the job's own number",
    },
    "--max-depth": {"type": int, "help": "depth of the trees instead of the job's own"},
    "--learning-rate": {
        "type": float,
        "help": "learning rate instead of the job's own",
    },
    "--patience": {
        "type": int,
        "help": "stop this many trees after the lowest test error, where there are test rows",
    },
    "--features": {
        "nargs": "+",
        "metavar": "FEATURE",
        "help": "model inputs instead of the job's own",
    },
    "--candidates": {
        "type": tuning.Candidate.parse,
        "nargs": "+",
        "metavar": "FEATURES:DEPTH:RATE:PATIENCE",
        "help": "models to compare instead of the job's own, as in hour,lag1:3:0.01:50; short zones get the first",
    },
    "--interval": {
        "help": "keep watching, such as every '1 minute', instead of stopping once caught up"
    },
}
_TREE_OPTIONS = (
    "--max-trees",
    "--max-depth",
    "--learning-rate",
    "--patience",
    "--features",
)
_FOLD_OPTIONS = ("--folds", "--test-size", "--gap")


def all_queries() -> dict[str, Query]:
    """Discover the public functions in :mod:`loadloom.plans` that take ``(spark, data_dir)`` and return a DataFrame."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and has_query_params
                and signature.return_annotation is DataFrame
            ):
                queries[name] = function
    return queries


def _load_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return open_readings(spark, args.input, args.format)


def _settings(preset: Settings, args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(preset)
    }
    return replace(
        preset,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _model(
    preset: Settings, features: Sequence[str], args: argparse.Namespace
) -> tuple[Settings, Sequence[str]]:
    return _settings(preset, args), args.features or features


def _build_folds(args: argparse.Namespace) -> RowFolds:
    return RowFolds(args.folds, args.test_size, args.gap)


def _horizon(args: argparse.Namespace) -> timedelta:
    return timedelta(days=args.horizon_days)


def _holdout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit calendar features before a cutoff, predict the rest and analyse the errors."""
    model_config = _model(SEASONAL_SETTINGS, CALENDAR_FEATURES, args)
    holdout.publish_calendar_holdout(
        _load_readings(spark, args), args.output, args.cutoff, *model_config
    )


def _rolling(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit lag and rolling features up to a cutoff and score the rest."""
    model_config = _model(ROLLING_SETTINGS, ROLLING_FEATURES, args)
    holdout.publish_rolling_holdout(
        _load_readings(spark, args), args.output, args.cutoff, *model_config
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the yearly-lag model on walk-forward folds."""
    model_config = _model(SEASONAL_SETTINGS, YEARLY_FEATURES, args)
    forecast.publish_backtest(
        _load_readings(spark, args),
        args.output,
        args.floor,
        _build_folds(args),
        *model_config,
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit on all clean history, forecast the coming year and save the model."""
    model_config = _model(FINAL_SETTINGS, YEARLY_FEATURES, args)
    forecast.publish_forecast(
        _load_readings(spark, args),
        args.output,
        _horizon(args),
        args.floor,
        *model_config,
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Choose each zone's features and tree settings by backtest, and forecast the coming year with the winner."""
    candidate_args = (args.candidates, 1) if args.candidates else ()
    options = {
        "horizon": _horizon(args),
        "floor": args.floor,
        "folds": _build_folds(args),
    }
    tuning.publish_tuned_forecast(
        _load_readings(spark, args), args.output, *candidate_args, **options
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast the coming year from saved models."""
    trees = Folder(spark, args.model).read()
    saved_models.publish_saved_forecast(
        _load_readings(spark, args), trees, args.output, _horizon(args), args.floor
    )


def _year_ahead(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from delivered meter files to a backtested forecast."""
    landing = Folder(spark, args.landing)
    model_configs = (
        _settings(SEASONAL_SETTINGS, args),
        *_model(FINAL_SETTINGS, YEARLY_FEATURES, args),
    )
    forecast.publish_year_ahead(
        landing,
        args.output,
        _horizon(args),
        args.floor,
        _build_folds(args),
        *model_configs,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the meter files that have not been loaded yet."""
    ingest.load_meter_files(Folder(spark, args.landing), Folder(spark, args.output))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job, stream = streams.connect(
        args.name, args.data, Folder(spark, args.inbox), Folder(spark, args.output)
    )
    job.start(stream, args.interval).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a folder of input tables and publish its result."""
    with releasing_scratch(), publishing(spark, args.output) as staging_dir:
        (staging_dir / args.name).write(all_queries()[args.name](spark, args.data))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(prog="loadloom", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str, names: Sequence[str] = ()
    ) -> None:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(
            name, formatter_class=argparse.ArgumentDefaultsHelpFormatter, **help_kwargs
        )
        subparser.set_defaults(run=handler)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    fit_options = ("output", "--format", *_TREE_OPTIONS)
    forecast_options = ("--floor", "--horizon-days")
    add_command("holdout", _holdout, "input", *fit_options, "--cutoff")
    add_command("rolling", _rolling, "input", *fit_options, "--cutoff")
    add_command("backtest", _backtest, "input", *fit_options, "--floor", *_FOLD_OPTIONS)
    add_command("forecast", _forecast, "input", *fit_options, *forecast_options)
    add_command(
        "tune",
        _tune,
        "input",
        "output",
        "--format",
        "--candidates",
        *forecast_options,
        *_FOLD_OPTIONS,
    )
    add_command(
        "predict", _predict, "input", "model", "output", "--format", *forecast_options
    )
    add_command(
        "year-ahead",
        _year_ahead,
        "landing",
        "output",
        *_TREE_OPTIONS,
        *forecast_options,
        *_FOLD_OPTIONS,
    )
    add_command("ingest", _ingest, "landing", "output")
    add_command(
        "watch",
        _watch,
        "data",
        "inbox",
        "output",
        "--interval",
        names=streams.JOB_NAMES,
    )
    add_command("query", _query, "data", "output", names=sorted(all_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadloom").setLevel(logging.INFO)
    with build_session(args.local_cores) as spark:
        args.run(spark, args)
