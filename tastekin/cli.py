"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tastekin.jobs import JOBS
from tastekin.session import build_session
from tastekin.sources.schemas import SCHEMAS
from tastekin.sources.scratch import clear_scratch
from tastekin.sources.workspace import Workspace

# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_OPTION_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"type": str, "nargs": "*"},
    "Mapping[str, int]": {"type": json.loads, "metavar": "JSON"},
    "Mapping[str, Mapping[str, int]]": {"type": json.loads, "metavar": "JSON"},
    "Users": {"type": int, "metavar": "USER_ID"},
}

# Always required, so that a scheduled run never falls back to a default date range.
_DATE_PARAMS = ("start", "end", "test_start", "test_end")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session, show the first rows and clear the scratch directory."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    try:
        run_job(spark, args).show(args.show, truncate=40)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog} {args.job}: error: {error}\n")
    finally:
        clear_scratch(spark)
        spark.stop()


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and ensure its result is written to the output directory.

    If the result is not already one of the job's stored tables, it is written under the job's name.
    """
    job = JOBS[args.job]
    data = (
        {name: f"{args.data}/{name}.parquet" for name in SCHEMAS} if args.data else {}
    )
    data.update(args.input)
    if unknown_tables := data.keys() - SCHEMAS.keys():
        raise ValueError(
            f"there is no input table called {', '.join(sorted(unknown_tables))}"
        )
    param_names = list(inspect.signature(job).parameters)[2:]
    result = job(spark, data, **{name: getattr(args, name) for name in param_names})
    workspace = Workspace(spark, data, args.out)
    return (
        result
        if workspace.holds(result)
        else workspace.result(args.job).replace(result)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tastekin", description="Collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_common_options(subparser)
        _add_job_options(subparser, job)
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    kv_opts = {"type": _parse_key_value, "action": "append", "default": []}
    parser.add_argument("--data", help="folder with <table>.parquet for each input")
    parser.add_argument(
        "--input", metavar="TABLE=LOCATION", help="one input elsewhere", **kv_opts
    )
    parser.add_argument("--out", required=True, help="folder for the stored tables")
    parser.add_argument("--show", type=int, default=10, help="result rows to print")
    parser.add_argument("--master", help="Spark master, if not left to spark-submit")
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **kv_opts
    )


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.name in _DATE_PARAMS:
            parser.add_argument(flag, type=int, required=True, metavar="yyyyMMdd")
        elif parameter.kind is parameter.KEYWORD_ONLY:
            kwargs = _OPTION_KWARGS_BY_TYPE[parameter.annotation]
            parser.add_argument(
                flag, default=parameter.default, help="(%(default)s)", **kwargs
            )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
