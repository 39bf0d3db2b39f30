"""Command-line interface to list, describe and run jobs, or import downloads as input tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from shiftgauge.catalog import JOBS
from shiftgauge.errors import JobError
from shiftgauge.run import Run
from shiftgauge.session import build_session
from shiftgauge.settings import Settings
from shiftgauge.sources.publishers import DEFAULT_AREA, import_downloads
from shiftgauge.sources.tables import SCHEMAS

# Job-specific parameters, mapped to their CLI flags.
_JOB_FLAGS = {
    "targets": "--target",
    "folder": "--folder",
    "inbox": "--inbox",
    "mapping": "--mapping",
    "area_id": "--area",
    "old": "--old",
    "new": "--new",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("shiftgauge").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except JobError as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(arguments: argparse.Namespace) -> None:
    print(inspect.getdoc(_find_job(arguments.job)))


def _find_job(name: str) -> Callable[..., DataFrame]:
    if name not in JOBS:
        raise JobError(f"no job is named {name}; see `shiftgauge list`")
    return JOBS[name]


def _run_job(arguments: argparse.Namespace) -> None:
    job = _find_job(arguments.job)
    options = dict(arguments.set, locations=dict(arguments.table))
    options |= {"multiline": arguments.multiline, "as_of": arguments.as_of}
    for parameter, flag in _JOB_FLAGS.items():
        if value := getattr(arguments, parameter):
            if parameter not in inspect.signature(job).parameters:
                raise JobError(f"{arguments.job} does not take {flag}")
            options[parameter] = value
    run = Run(build_session(), arguments.data_dir, arguments.out_dir)
    result = job(run.spark, run.data_dir, out_dir=run.out_dir, **options)
    run.store(f"results/{arguments.job}", result).show(30, truncate=40)


def _import_tables(arguments: argparse.Namespace) -> None:
    directories = arguments.download_dir, arguments.data_dir
    tables = import_downloads(build_session(), *directories, area_id=arguments.area)
    print("imported:", ", ".join(tables) or "nothing")


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    field_types = {field.name: field.type for field in fields(Settings)}
    if name not in field_types:
        raise argparse.ArgumentTypeError(
            f"{name} is not one of {', '.join(field_types)}"
        )
    try:
        parsed = (
            date.fromisoformat(value)
            if field_types[name] is date
            else field_types[name](value)
        )
        Settings(**{name: parsed})
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return name, parsed


def _parse_table_location(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SCHEMAS)}"
        )
    return table, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftgauge", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    describe_parser = commands.add_parser(
        "describe", help="say what a job returns, and why"
    )
    describe_parser.set_defaults(command=_describe_job)
    describe_parser.add_argument("job")

    run_parser = commands.add_parser(
        "run", help="run a job and store its result under OUT_DIR/results"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument("out_dir", help="the folder to publish in")
    repeatable = {"action": "append", "default": []}
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a setting",
        **repeatable,
    )
    run_parser.add_argument(
        "--table",
        type=_parse_table_location,
        metavar="TABLE=PATH",
        help="an input",
        **repeatable,
    )
    run_parser.add_argument(
        "--target", dest="targets", help="an output of the study", **repeatable
    )
    run_parser.add_argument("--folder", help="the delivered files, for an ingest job")
    run_parser.add_argument("--inbox", help="where files arrive, for a streaming job")
    run_parser.add_argument(
        "--multiline", metavar="TABLE", help="has quoted line breaks", **repeatable
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="ignore rows received from this day"
    )
    run_parser.add_argument(
        "--mapping", help="a CSV file of occupation codes and their sectors"
    )
    run_parser.add_argument(
        "--area", dest="area_id", type=int, help="the area of downloaded postings"
    )
    run_parser.add_argument("--old", help="the output folder of an earlier release")
    run_parser.add_argument("--new", help="the output folder of a later release")

    import_parser = commands.add_parser(
        "import", help="turn downloaded files into input tables"
    )
    import_parser.set_defaults(command=_import_tables)
    import_parser.add_argument("download_dir")
    import_parser.add_argument("data_dir")
    import_parser.add_argument(
        "--area", type=int, default=DEFAULT_AREA, help="the feeds' reporting area"
    )
    return parser


if __name__ == "__main__":
    main()
