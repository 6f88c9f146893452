"""Command-line interface: ``python -m sightline <job or report> --input <folder> --output <folder>``."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

from sightline import plans, streaming
from sightline.functions.dates import Span
from sightline.operators.inference import Model
from sightline.session import build_session
from sightline.sources.store import Store
from sightline.streaming.sinks import Pace

Command = Callable[..., DataFrame]

# Help text for --input, keyed by the name of the command's second parameter.
INPUT_DESCRIPTIONS = {
    "data_dir": "folder that holds the input tables",
    "landing_dir": "folder in which Parquet files arrive",
    "table": "a Parquet table",
    "model_dir": "folder in which the model was saved",
    "tree": "root of a tree of files",
}

# Option value parsers, keyed by parameter type. A model is specified as package.module:object.
OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    Span: Span.parse,
    Model: pkgutil.resolve_name,
}


def discover_commands() -> dict[str, Command]:
    """Return the jobs and reports exported by the ``plans`` subpackages and ``streaming``, keyed by name."""
    plan_modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        *(importlib.import_module(module.name) for module in plan_modules),
        streaming,
    ]
    return {
        name: getattr(package, name) for package in packages for name in package.__all__
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Jobs write their own tables; a report's result is saved under the report's name."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    input_path = options.pop("input")
    output_dir = options.pop("output")
    command = discover_commands()[name]
    spark = build_session(name)
    parameters = inspect.signature(command).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    result_df = command(spark, input_path, **options)
    if not name.endswith("_job"):
        Store(spark, output_dir)[name].replace(result_df)
    print(f"{name} stored its results in {output_dir}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sightline", description="Run a job or report on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in discover_commands().items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, input_param, *option_params = inspect.signature(command).parameters.values()
        subparser.add_argument(
            "--input", required=True, help=INPUT_DESCRIPTIONS[input_param.name]
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for stored tables, models and reports",
        )
        for param in option_params:
            if param.name != "output_dir":
                _add_option(subparser, param)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type = (
        get_args(param.annotation)[0] if param.default is None else param.annotation
    )
    if param_type is Pace:
        parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
        parser.add_argument(
            "--interval",
            help="keep running, with a batch every such interval, as in '1 minute'",
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param_type in OPTION_TYPES:
        hint = (
            "a Model, as package.module:object"
            if param_type is Model
            else "default: %(default)s"
        )
        required = param.default is param.empty
        parser.add_argument(
            flag,
            type=OPTION_TYPES[param_type],
            default=param.default,
            required=required,
            help=hint,
        )
