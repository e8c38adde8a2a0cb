"""The command line: `lakemill <command>`, or `spark-submit lakemill/__main__.py <command>`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from lakemill.cli import commands
from lakemill.cli.reports import REPORTS
from lakemill.plans.catalog import BATCHES
from lakemill.plans.definitions import DefinitionError
from lakemill.session import build_session
from lakemill.sinks.parquet import RETAINED_SNAPSHOTS
from lakemill.sources.lake import StreamingLake
from lakemill.sources.text_files import FILE_FORMAT_OPTIONS
from lakemill.sync.log import LOG_TABLE

_SETTINGS_HELP = "a JSON file with connection settings"


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if any job failed or could not be logged."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakemill").setLevel(logging.INFO)
    try:
        return options.run(build_session(options.master), options)
    except DefinitionError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakemill", description="Replicate ERP data and derive planning tables."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(run: commands.Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    sync = add(commands.sync)
    sync.add_argument(
        "jobs",
        nargs="+",
        metavar="job",
        help=f"a job key, or a batch: {', '.join(BATCHES)}",
    )
    sync.add_argument(
        "--empty-to-null", action="store_true", help="store null in place of '' and 0"
    )

    freshness = add(commands.freshness)

    reconcile = add(commands.reconcile)
    reconcile.add_argument("job", help="the job key of a replica")

    load = add(commands.load)
    load.add_argument("table")
    load.add_argument("file_format", choices=FILE_FORMAT_OPTIONS)
    load.add_argument("folder")
    load.add_argument(
        "--schema",
        required=True,
        help="the columns, as in 'item string, wght decimal(19,6)'",
    )
    load.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for the reader, as in sep=;",
    )

    report = add(commands.report)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help=", ".join(sorted(REPORTS))
    )
    report.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as now=2025-07-01",
    )

    stream = add(commands.stream)
    stream.add_argument(
        "name",
        help=f"the key of an incremental job, or one of {', '.join(commands.STREAMS)}",
    )
    stream.add_argument(
        "--interval",
        help="keep polling, say every '5 minutes'; by default stop when caught up",
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=StreamingLake.files_per_batch
    )
    stream.add_argument(
        "--state-folder",
        metavar="FOLDER",
        help="for checkpoints; by default the Parquet warehouse",
    )

    snapshots = add(commands.snapshots)
    snapshots.add_argument("tables", nargs="+", metavar="table")

    for command in (sync, reconcile):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--lake", metavar="FOLDER")
        source.add_argument(
            "--source-database", type=Path, metavar="FILE", help=_SETTINGS_HELP
        )
    for command in (report, stream):
        command.add_argument("--lake", required=True, metavar="FOLDER")
    for command in (sync, freshness):
        command.add_argument(
            "--log-table",
            default=LOG_TABLE,
            metavar="NAME",
            help="the table that holds the sync log",
        )
    for command in (sync, freshness, stream):
        command.add_argument(
            "--keep-snapshots",
            type=int,
            default=RETAINED_SNAPSHOTS,
            help="of those that this run writes",
        )
        target = command.add_mutually_exclusive_group(required=True)
        target.add_argument("--warehouse", metavar="FOLDER")
        target.add_argument("--target-catalog", metavar="NAMESPACE")
        target.add_argument(
            "--target-database", type=Path, metavar="FILE", help=_SETTINGS_HELP
        )
    for command in (reconcile, load, report, snapshots):
        command.add_argument("--warehouse", required=True, metavar="FOLDER")
    for command in (sync, freshness, reconcile, stream):
        command.add_argument(
            "--declared",
            type=Path,
            metavar="FILE",
            help="a JSON file of further sources and jobs",
        )
    return parser
