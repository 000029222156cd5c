"""Command-line interface: ``python -m earshot <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from earshot.plans import (
    backtests,
    batch,
    clusters,
    comparison,
    descent,
    ingest,
    lookups,
    matrix,
    nmf,
    pools,
    profile,
    ratings,
    recommendations,
    scoring,
    svd,
    updates,
)
from earshot.session import build_session
from earshot.streaming import listens, requests

JOB_MODULES = (
    batch,
    ingest,
    profile,
    ratings,
    matrix,
    svd,
    nmf,
    descent,
    comparison,
    scoring,
    lookups,
    clusters,
    pools,
    recommendations,
    backtests,
    updates,
    listens,
    requests,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only positional parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.getfullargspec(function).args == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only job argument."""
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            is_string = job.__annotations__[option].startswith("str")
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=str if is_string else json.loads,
                default=default,
                help="default: %(default)s",
            )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job from ``modules``."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    n_rows = options.pop("show")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=60)
