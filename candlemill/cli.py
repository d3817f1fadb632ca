"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass
from datetime import date
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from candlemill.catalog import JOBS, Job
from candlemill.session import build_session, tune_parallelism
from candlemill.sources import folders


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job and show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("candlemill").setLevel(logging.INFO)

    job = JOBS[options["job"]]
    job_kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    spark = spark or build_session(options["master"])
    input_dirs = filter(
        None, map(options.get, ("data_dir", "files_dir", "warehouse_dir"))
    )
    tune_parallelism(spark, sum(folders.size(spark, folder) for folder in input_dirs))

    result = job(spark, **job_kwargs)
    if options["save"]:
        result.write.parquet(options["save"])
    else:
        result.show(options["show"], truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "candlemill", description="Daily equity-price analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                field_types = get_type_hints(parameter.annotation)
                for field, default in asdict(parameter.default).items():
                    _add_option(subparser, field, field_types[field], default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--master", help="the cluster, unless spark-submit has chosen it"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="a new folder for the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saved"
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_: type, default: object
) -> None:
    if isinstance(type_, UnionType):
        type_ = get_args(type_)[0]
    is_list = get_origin(type_) is list
    item_type = get_args(type_)[0] if is_list else type_
    is_required = default is inspect.Parameter.empty
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=date.fromisoformat if item_type is date else item_type,
        nargs="+" if is_list else None,
        required=is_required,
        default=default,
        help=None if is_required or default is None else f"default: {default}",
    )


def _resolve_argument(
    parameter: inspect.Parameter, options: dict[str, object]
) -> object:
    """Return a parameter's value, building dataclass parameters from their per-field options."""
    if is_dataclass(parameter.default):
        return parameter.annotation(
            **{name: options[name] for name in asdict(parameter.default)}
        )
    return options[parameter.name]
