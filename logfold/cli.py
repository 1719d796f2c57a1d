"""Run any job or streaming application from the command line. Its parameters become options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logfold import models, plans, streaming
from logfold.plans.synthetic import write_synthetic_transactions
from logfold.session import build_session
from logfold.sources.outputs import publish
from logfold.streaming.broker import Broker, broker_at
from logfold.streaming.cut_over import hand_over_applications
from logfold.streaming.runner import StreamOptions
from logfold.streaming.words import restore_word_changelog

_SECONDS_ARG_KWARGS = {
    "type": lambda text: timedelta(seconds=float(text)),
    "metavar": "SECONDS",
}
_ARG_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    timedelta: _SECONDS_ARG_KWARGS,
    timedelta | None: _SECONDS_ARG_KWARGS,
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "*", "type": int},
    Mapping[str, str]
    | None: {
        "nargs": "+",
        "type": lambda text: text.split("=", 1),
        "metavar": "NAME=VALUE",
    },
    Broker: {"type": broker_at, "metavar": "HOST:PORT|FOLDER"},
}
_COMMON_OPTION_HELP = {
    "data_dir": "folder with the stored logs",
    "output_dir": "where to write; by default a new folder under spark.checkpoint.dir",
    "work_dir": "folder for the application's logs, outputs and checkpoints",
    "source": "folder into which the input's Parquet files arrive",
    "output": "folder to publish to",
    "quarantine": "folder for the records that cannot be read",
    "checkpoint": "folder for progress and state; give the same one to continue",
}


def discover_commands() -> dict[str, Callable]:
    """Return all jobs that take (spark, data_dir) and all `run_*` applications, keyed by command name."""
    commands = [
        write_synthetic_transactions,
        restore_word_changelog,
        hand_over_applications,
    ]
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                first_args = list(inspect.signature(function).parameters)[:2]
                is_command = first_args == ["spark", "data_dir"] or (
                    name.startswith("run_") and first_args[0] == "spark"
                )
                if is_command and function.__module__ == module.name:
                    commands.append(function)
    return dict(
        sorted((function.__name__.replace("_", "-"), function) for function in commands)
    )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function, eval_str=True).parameters
    for name, parameter in list(parameters.items())[1:]:
        if parameter.annotation is StreamOptions:
            parser.add_argument(
                "--interval",
                help='keep running, e.g. "10 seconds"; by default catch up and stop',
            )
            parser.add_argument(
                "--max-files-per-batch",
                type=int,
                help="take at most this many, oldest first",
            )
            if "broker" in parameters:
                parser.add_argument(
                    "--max-records-per-batch",
                    type=int,
                    help="fetch at most this many per topic",
                )
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=argparse.SUPPRESS,
            help=_COMMON_OPTION_HELP.get(
                name, None if required else f"default: {parameter.default}"
            ),
            **_ARG_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )
    if "data_dir" in parameters and "output_dir" not in parameters:
        parser.add_argument(
            "--output-dir",
            dest="result_dir",
            metavar="OUTPUT_DIR",
            help="write the result as a table",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and application."""
    parser = argparse.ArgumentParser(prog="logfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Batch jobs print their first result rows; streaming applications may keep running."""
    args = vars(build_parser().parse_args(argv))
    function = args.pop("function")
    result_dir = args.pop("result_dir", None)
    if "interval" in args:
        stream_option_names = (
            "interval",
            "max_files_per_batch",
            "max_records_per_batch",
        )
        args["options"] = StreamOptions(
            **{name: args.pop(name, None) for name in stream_option_names}
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logfold").setLevel(logging.INFO)
    spark = spark or build_session(f"logfold {function.__name__}")
    result = function(spark, **args)
    if isinstance(result, DataFrame):
        (publish(result, result_dir) if result_dir else result).show(truncate=80)
    elif args["options"].interval:
        spark.streams.awaitAnyTermination()
