"""Command-line interface: `python -m tallydesk JOB DATA_DIR [options]`."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime

from tallydesk.catalog import Job, get_jobs, get_job_description
from tallydesk.session import build_session
from tallydesk.sinks.tables import save_table
from tallydesk.streaming.runner import DEFAULT_REFRESH_SECONDS, Pace


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run one job, optionally save its result, and show the first rows."""
    options = vars(_build_parser(offered or get_jobs()).parse_args(argv))
    job, data_dir, master, output_dir, n_preview_rows = map(
        options.pop, ("job", "data_dir", "master", "save", "show")
    )
    if "follow" in options:
        options["pace"] = Pace(options.pop("follow"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallydesk").setLevel(logging.INFO)

    result = job(build_session(master), data_dir, **options)
    if output_dir:
        result = save_table(result, output_dir)
    if n_preview_rows:
        result.show(n_preview_rows, truncate=60)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallydesk", description="Election-night data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        subparser = subparsers.add_parser(
            name,
            help=get_job_description(job).replace("%", "%%"),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the returned rows there as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default 20)",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a command-line option for each of the job's keyword parameters."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is Pace:
            parser.add_argument(
                "--follow",
                type=int,
                nargs="?",
                const=DEFAULT_REFRESH_SECONDS,
                metavar="SECONDS",
                help=f"keep running, with a batch every so many seconds (default {DEFAULT_REFRESH_SECONDS})",
            )
            parser.add_argument("--files-per-batch", type=int, metavar="N")
        elif parameter.annotation is bool:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            param_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            converter = datetime.fromisoformat if param_type is datetime else param_type
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=converter, default=parameter.default
            )
