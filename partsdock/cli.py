"""Command-line interface: `python -m partsdock JOB SOURCE OUTPUT [options]`. Options come from the job's signature."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from partsdock.jobs import discover_jobs, intake, inventory, purge, upkeep, uploads
from partsdock.jobs.streams import Pace
from partsdock.session import SETTINGS
from partsdock.sources.scratch import scratch_space
from partsdock.sources.store import new_run

_JOBS_WITHOUT_SOURCE = (
    intake.store_catalog,
    inventory.lake_changes,
    purge.purge_planned,
    purge.settle_deletions,
    purge.write_purge_list,
    upkeep.billed_storage,
    upkeep.scrub_lake,
    uploads.log_all_markers,
)

_ARGPARSE_OPTIONS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        argparse_options = _ARGPARSE_OPTIONS.get(parameter.annotation, {})
        if parameter.annotation is Pace:
            _add_parameters(parser, Pace)
        elif parameter.default is not parameter.empty and name != "output":
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                **argparse_options,
            )
        elif name != "spark":
            parser.add_argument(name, **argparse_options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="partsdock", description="Supplier catalog intake on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*discover_jobs().values(), *_JOBS_WITHOUT_SOURCE):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        if "output" not in inspect.signature(job).parameters:
            subparser.add_argument(
                "output",
                help="where to write the returned rows, as a table named after the job",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        arguments["pace"] = Pace(
            **{
                field.name: arguments.pop(field.name)
                for field in dataclasses.fields(Pace)
            }
        )

    spark = (
        SparkSession.builder.appName(f"partsdock {job.__name__}")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    with scratch_space():
        if "output" in parameters:
            job(spark, **arguments)
        else:
            with new_run(spark, arguments.pop("output")) as run_dir:
                job(spark, **arguments).write.parquet(f"{run_dir}/{job.__name__}")
