"""CLI for `plybank JOB [options]`. Options are generated from each job function's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from plybank.catalog import TOPICS
from plybank.session import build_session
from plybank.sources.warehouse import Warehouse
from plybank.streaming.runner import Inbox

Topics = Mapping[str, Sequence[Callable]]

# Parameters built from a directory path: parameter name -> (option name, factory).
_FOLDER_PARAMETERS = {
    "warehouse": ("output_root", Warehouse.at),
    "inbox": ("data_dir", Inbox),
}
_OPTION_HELP = {
    "data_dir": "the folder with the input tables",
    "output_root": "the folder for written tables; if left out, they are discarded at the end",
}


def main(argv: Sequence[str] | None = None, topics: Topics = TOPICS) -> None:
    """Run one job. Exceptions propagate so the process exits with a non-zero status."""
    options = _build_parser(topics).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(options.master)
    job = options.function
    result = job(
        *(
            _resolve_argument(name, options, spark)
            for name in inspect.signature(job).parameters
        )
    )
    if result is None:
        return
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(options.show, truncate=60)


def _resolve_argument(
    name: str, options: argparse.Namespace, spark: SparkSession
) -> Any:
    if name in _FOLDER_PARAMETERS:
        option, factory = _FOLDER_PARAMETERS[name]
        return factory(spark, getattr(options, option))
    return spark if name == "spark" else getattr(options, name)


def _build_parser(topics: Topics) -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "plybank", epilog=_format_overview(topics), formatter_class=formatter
    )
    commands = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="see below"
    )
    for job in (job for jobs in topics.values() for job in jobs):
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, description=doc, formatter_class=formatter
        )
        command.set_defaults(function=job)
        signature = inspect.signature(job)
        for parameter in signature.parameters.values():
            if parameter.name != "spark":
                _add_option(command, parameter)
        if signature.return_annotation is DataFrame:
            command.add_argument(
                "--save-to", help="write the whole result to this new folder"
            )
            command.add_argument(
                "--show", type=int, default=20, help="else print this many rows"
            )
        command.add_argument(
            "--master", help="Spark's master URL, unless spark-submit sets it"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    arg_type = parameter.annotation
    if name in _FOLDER_PARAMETERS:
        name, arg_type = _FOLDER_PARAMETERS[name][0], str
    required = parameter.default is parameter.empty
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": _get_type_converter(arg_type)}
    )
    command.add_argument(
        f"--{name.replace('_', '-')}",
        required=required,
        default=None if required else parameter.default,
        help=_OPTION_HELP.get(name, None if required else "default: %(default)s"),
        **kwargs,
    )


def _get_type_converter(annotation: Any) -> Callable[[str], Any]:
    """Return a converter for a type such as `int` or `int | None`; the latter accepts "None"."""
    base_type, *other_types = get_args(annotation) or [annotation]

    def value(text: str) -> Any:
        return None if text == "None" and NoneType in other_types else base_type(text)

    return value


def _format_overview(topics: Topics) -> str:
    lines = []
    for topic, jobs in topics.items():
        summaries = (
            f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        )
        lines += [f"{topic}:", *summaries, ""]
    return "\n".join(lines)
