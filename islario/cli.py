"""Command-line interface: ``islario <job> <data_dir> [options]`` runs a job and writes or displays its result."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from islario.operators.date_formats import AmbiguousDates
from islario.plans import (
    analyses,
    audits,
    boundaries,
    editions,
    education,
    extracts,
    income,
    ingest,
    layouts,
    maps,
    models,
    periods,
    report,
    stores,
)
from islario.runtime.location import Location
from islario.runtime.session import build_session
from islario.sinks.results import write_result
from islario.streaming import jobs as streams

_JOB_MODULES = (
    report,
    ingest,
    analyses,
    layouts,
    stores,
    audits,
    income,
    education,
    boundaries,
    maps,
    models,
    extracts,
    streams,
    editions,
    periods,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose only required parameters are ``spark`` and ``data_dir``."""

    def is_job(name: str, function: Callable, module_name: str) -> bool:
        required = [
            p.name
            for p in inspect.signature(function).parameters.values()
            if p.default is p.empty
        ]
        return (
            function.__module__ == module_name
            and not name.startswith("_")
            and required == ["spark", "data_dir"]
        )

    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if is_job(name, function, module.__name__)
    }


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="folder that holds the tables and deliveries")
    parser.add_argument(
        "--result",
        metavar="PATH",
        help="new folder for the returned table, which is else shown",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "csv", "json", "orc"],
        help="of --result",
    )
    parser.add_argument(
        "--result-table",
        default="",
        metavar="NAME",
        help="publish --result in the catalog",
    )
    for parameter in inspect.signature(job).parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "output_dir":
            parser.add_argument(
                flag,
                required=True,
                metavar="PATH",
                help="folder in which the job keeps its tables",
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                nargs="*",
                default=default,
                metavar="TEXT",
                help="default: %(default)r",
            )
        elif isinstance(default, Mapping):
            parser.add_argument(
                flag,
                type=json.loads,
                default=default,
                metavar="JSON",
                help="default: %(default)r",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)r"
            )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job named on the command line, exposing its keyword parameters as CLI options."""
    jobs = discover_jobs(modules)
    parser = argparse.ArgumentParser(
        prog="islario", description="Regional statistics as Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )

    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    result_path = options.pop("result")
    result_format = options.pop("format")
    if (table := options.pop("result_table")) and not result_path:
        parser.error("--result-table needs a --result folder to keep the table in")
    spark = build_session()
    if result_path and not table and Location(spark, result_path).exists():
        parser.exit(2, f"islario: {result_path} already exists\n")
    try:
        result = job(spark, **options)
        if result_path:
            write_result(result, result_path, result_format, table=table)
        else:
            result.show(truncate=40)
    except (FileNotFoundError, FileExistsError, AmbiguousDates) as exc:
        parser.exit(2, f"islario: {exc}\n")
