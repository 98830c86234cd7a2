"""Run any job from the command line."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from proportia import plans, streaming
from proportia.session import get_session
from proportia.sources.store import Outputs

DEFAULT_JOB = "score_distribution"
JOB_PACKAGES = (plans, streaming)

Job = Callable[..., DataFrame]


def discover_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Job]:
    """Find public functions in `packages` that take `(spark, data_dir)` and return a DataFrame."""
    modules = [
        import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def _build_parser(default_job: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="proportia", description=__doc__)
    parser.add_argument(
        "job", nargs="?", default=default_job, help="default: %(default)s"
    )
    parser.add_argument(
        "--list", action="store_true", help="describe the jobs and stop"
    )
    parser.add_argument("--data", help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder for the job's tables and for its `result`"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print; default: %(default)s"
    )
    return parser


def _parse_job_parameters(
    job: Job, assignments: Sequence[str], output_dir: str | None
) -> dict[str, object]:
    signature = inspect.signature(job)
    parameters = (
        {"output_dir": output_dir} if "output_dir" in signature.parameters else {}
    )
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        is_int = (
            name in signature.parameters
            and signature.parameters[name].annotation is int
        )
        parameters[name] = int(raw_value) if is_int else raw_value
    signature.bind("spark", "data_dir", **parameters)
    return parameters


def main(
    argv: Sequence[str] | None = None,
    packages: Sequence[ModuleType] = JOB_PACKAGES,
    default_job: str = DEFAULT_JOB,
) -> None:
    """Run a job, show the first rows of its result, and write the result if `--output` is set."""
    parser = _build_parser(default_job)
    jobs = discover_jobs(packages)
    arguments = parser.parse_args(argv)
    if arguments.list:
        print(
            "\n".join(
                f"{name:26} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return
    if arguments.job not in jobs:
        parser.error(f"there is no job {arguments.job}; see --list")
    if not arguments.data:
        parser.error("--data is required")
    job = jobs[arguments.job]
    try:
        parameters = _parse_job_parameters(job, arguments.set, arguments.output)
    except (TypeError, ValueError) as exc:
        parser.error(f"{arguments.job}: {exc}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("proportia").setLevel(logging.INFO)
    spark = get_session(arguments.master)
    result = job(spark, arguments.data, **parameters)
    if arguments.output:
        result = Outputs(spark, arguments.output, arguments.job).write("result", result)
    result.show(arguments.rows, truncate=False)
