"""Run one job from the command line: ``python -m meteospark JOB DATA_DIR OUT_DIR``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meteospark.catalog import discover_jobs
from meteospark.errors import MeteosparkError
from meteospark.session import build_session
from meteospark.sources.output import OutputFolder

_OPTION_TYPES = {int: int, float: float, str: str, str | None: str}


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the job's keyword-only parameters that can be exposed as CLI options."""
    parameters = inspect.signature(job).parameters.values()
    return [
        p
        for p in parameters
        if p.kind is p.KEYWORD_ONLY and p.annotation in (bool, *_OPTION_TYPES)
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meteospark", description="Wind and solar potential from weather."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "out_dir",
            help="the folder to write to; the returned rows become result.parquet",
        )
        subparser.add_argument(
            "--no-result", action="store_true", help="write only the job's own outputs"
        )
        subparser.add_argument(
            "--show", type=int, default=0, metavar="ROWS", help="print the first rows"
        )
        for option in _get_job_options(job):
            flag = f"--{option.name.replace('_', '-')}"
            if option.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                option_type = _OPTION_TYPES[option.annotation]
                subparser.add_argument(
                    flag,
                    type=option_type,
                    default=option.default,
                    help="default: %(default)s",
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    output = OutputFolder.for_job(spark, args.out_dir, args.job)
    kwargs = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "out_dir" in inspect.signature(job).parameters:
        kwargs["out_dir"] = args.out_dir
    result = job(spark, args.data_dir, **kwargs)
    return result if args.no_result else output.write_table("result", result)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("meteospark").setLevel(logging.INFO)
    try:
        result = run(build_session(f"meteospark {args.job}"), args)
    except MeteosparkError as error:
        print(f"{args.job} stopped: {error}", file=sys.stderr)
        return 1
    if args.show:
        result.show(args.show)
    return 0
