"""Command-line interface. Each job's options are derived from its keyword parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shareledger.jobs import changes, maintenance, models, publishing, reports, streams

_TYPE_PARSERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in (reports, publishing, changes, maintenance, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shareledger", description="Run a share-ledger job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        _, folder_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("folder", metavar=folder_param.name.upper())
        subparser.add_argument(
            "--result", help="new folder for the result; else its first rows print"
        )
        for param in option_params:
            required = param.default is param.empty
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=_TYPE_PARSERS.get(param.annotation, str),
                default=param.default,
                required=required,
                help=None if required else "default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_argument_parser().parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("folder")
    result_dir = options.pop("result")
    logging.basicConfig()
    logging.getLogger("shareledger").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"shareledger {name}").getOrCreate()
    result_df = get_all_jobs()[name](spark, input_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
