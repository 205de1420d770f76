"""Command-line interface. Each job in :mod:`barloom.plans` is a subcommand whose keyword arguments are options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from barloom.plans import (
    analysis,
    cleaning,
    evaluation,
    features,
    indicators,
    ingestion,
    live,
    profiling,
    series,
    training,
    validation,
)
from barloom.runtime import get_session, release_scratch

Job = Callable[..., DataFrame]

_MODULES = (
    ingestion,
    profiling,
    cleaning,
    series,
    indicators,
    features,
    analysis,
    validation,
    training,
    evaluation,
    live,
)


def jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, offered: Sequence[Job] | None = None
) -> None:
    """Run one of the ``offered`` jobs (default: the market jobs) and write its result or show the first rows."""
    jobs_by_name = {job.__name__: job for job in offered or jobs().values()}
    options = vars(_build_parser(jobs_by_name).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    spark = get_session(f"barloom {job_name}")
    try:
        result_df = jobs_by_name[job_name](spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=False)
    finally:
        release_scratch(spark)


def _build_parser(jobs_by_name: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Run a ready-made job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder with the tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            param_type = param.annotation
            if get_origin(param_type) is UnionType:
                param_type = get_args(param_type)[0]
            arg_options = (
                {"nargs": "+"}
                if get_origin(param_type) is Sequence
                else {"type": param_type}
            )
            arg_options = (
                {"action": "store_true"} if param_type is bool else arg_options
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                default=param.default,
                **arg_options,
            )
    return parser
