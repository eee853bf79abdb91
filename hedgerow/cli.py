"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hedgerow import plans
from hedgerow.session import build_session
from hedgerow.storage import tables

JOB_MODULES = (
    *(
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    ),
    "hedgerow.streaming.jobs",
)


def jobs(modules: Sequence[str] = JOB_MODULES) -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``modules`` whose only required parameters are ``spark`` and ``data_dir``."""

    def is_job(func: Callable) -> bool:
        parameters = inspect.signature(func).parameters.values()
        return [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: func
        for module in map(importlib.import_module, modules)
        for name, func in vars(module).items()
        if inspect.isfunction(func) and not name.startswith("_") and is_job(func)
    }


def _option(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser(
    available_jobs: dict[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in available_jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="hedgerow",
        description="Run a job on a folder of input tables.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available_jobs, metavar="JOB")
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--out",
        help="the folder for the job's tables and its result; without it, rows are shown",
    )
    parser.add_argument(
        "--master", help="the Spark master, if the environment names none"
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter, text or JSON",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    available_jobs = jobs(modules)
    parser = _build_parser(available_jobs)
    args = parser.parse_args(argv)
    job = available_jobs[args.job]
    options = dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(options.keys() - job_params):
        parser.error(
            f"{args.job} has no parameter {unknown_params[0]}; it has {job_params}"
        )
    if "out_dir" in job_params:
        options.setdefault("out_dir", args.out)

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("hedgerow").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.out:
        tables.save(result_df, f"{args.out}/results/{args.job}.parquet")
    else:
        result_df.show()
