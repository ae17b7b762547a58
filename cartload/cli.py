"""Command-line interface: `python -m cartload <job> <data_dir> [options]`. Options come from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from cartload.jobs import JOB_GROUPS, Job
from cartload.session import build_session
from cartload.sources.database import Database
from cartload.sources.scratch import materialize

_DIR_OPTION_HELP = {
    "data_dir": "the folder that holds the input",
    "lake_dir": "the output folder of earlier jobs",
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    groups: Mapping[str, Sequence[Job]] = JOB_GROUPS,
) -> int:
    """Run a job and show its result. Return exit code 1 if any row has `passed` set to false, otherwise 0."""
    options = vars(build_parser(groups).parse_args(argv))
    job = options.pop("job")
    n_rows_to_show = options.pop("show")
    result_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartload").setLevel(logging.INFO)
    spark = spark or build_session()
    if options.get("database"):
        options["database"] = Database.from_file(spark, options["database"])
    if "spark" in inspect.signature(job).parameters:
        options["spark"] = spark

    result_df = job(**options)
    is_validation_report = "passed" in result_df.columns
    if result_path:
        result_df.write.parquet(result_path)
        result_df = spark.read.parquet(result_path)
    elif is_validation_report:
        result_df = materialize(result_df)
    result_df.show(n_rows_to_show, truncate=120)
    return int(is_validation_report and not result_df.filter("NOT passed").isEmpty())


def build_parser(
    groups: Mapping[str, Sequence[Job]] = JOB_GROUPS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    overview = "\n\n".join(
        "\n".join(
            [
                f"{group}:",
                *(f"  {job.__name__:30}{get_job_summary(job)}" for job in jobs),
            ]
        )
        for group, jobs in groups.items()
    )
    raw_formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "cartload", epilog=overview, formatter_class=raw_formatter
    )
    subparsers = parser.add_subparsers(
        metavar="job", required=True, help="one of the jobs below"
    )
    for job in chain.from_iterable(groups.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=raw_formatter
        )
        subparser.set_defaults(job=job)
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _DIR_OPTION_HELP:
                subparser.add_argument(
                    parameter.name, help=_DIR_OPTION_HELP[parameter.name]
                )
            elif parameter.name != "spark":
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    **_build_argument_kwargs(parameter, type_hints[parameter.name]),
                )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder to write the whole result to, as Parquet",
        )
    return parser


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _build_argument_kwargs(
    parameter: inspect.Parameter, annotation: Any
) -> dict[str, Any]:
    if get_origin(annotation) is UnionType:
        (annotation,) = set(get_args(annotation)) - {NoneType}
    required = parameter.default is inspect.Parameter.empty
    kwargs = {"required": True} if required else {"default": parameter.default}
    if not required and parameter.default and annotation is not str:
        kwargs["help"] = "default: %(default)s"
    if annotation is bool:
        return kwargs | {"action": "store_true"}
    if annotation is Database:
        return kwargs | {
            "metavar": "FILE",
            "help": "a JSON file with the database's url and properties",
        }
    if get_origin(annotation) is Mapping:
        return kwargs | {"type": json.loads, "metavar": "JSON"}
    if get_origin(annotation) is Sequence:
        return kwargs | {"type": get_args(annotation)[0], "nargs": "+"}
    return kwargs | {"type": date.fromisoformat if annotation is date else annotation}
