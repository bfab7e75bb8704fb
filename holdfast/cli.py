"""The command line: ``python -m holdfast JOB DATA_DIR [--output-dir DIR] [job options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.learning.search import Budget
from holdfast.plans import (
    auditing,
    evaluation,
    experiments,
    exploration,
    insights,
    preparation,
    review,
    sampling,
    screening,
    serving,
    training,
    workflow,
)
from holdfast.session import build_session
from holdfast.sources.workspace import Workspace
from holdfast.streaming import requests, uploads

JOB_MODULES = (
    exploration,
    preparation,
    screening,
    sampling,
    auditing,
    training,
    experiments,
    evaluation,
    insights,
    review,
    serving,
    workflow,
    requests,
    uploads,
)

_OPTION_TYPES = {
    "int": int,
    "float": float,
    "search.Budget": lambda text: Budget(**json.loads(text)),
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function that takes ``(spark, data_dir)`` and returns a DataFrame."""

    def is_job(function: Callable) -> bool:
        signature = inspect.signature(function)
        return (
            list(signature.parameters)[:2] == ["spark", "data_dir"]
            and signature.return_annotation == "DataFrame"
        )

    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and is_job(function)
    }


def _build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run one job on the tables in a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.add_argument(
            "--output-dir",
            help="where to write; by default a new folder in spark.checkpoint.dir",
        )
        for option, parameter in inspect.signature(job).parameters.items():
            if option in ("spark", "output_dir"):
                continue
            if parameter.default is parameter.empty:
                job_parser.add_argument(option)
            else:
                converter = _OPTION_TYPES.get(parameter.annotation, str)
                flag = "--" + option.replace("_", "-")
                job_parser.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job, write its result to ``results/<job>`` in the output directory, and show the first rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job_name = options.pop("job")
    job = discover_jobs(modules)[job_name]
    spark = build_session()
    workspace = Workspace(spark, options.pop("output_dir"))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = workspace.root
    workspace.publish(f"results/{job_name}", job(spark, **options)).show()
