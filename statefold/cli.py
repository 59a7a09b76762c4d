"""Command-line interface. See ``python -m statefold --help``."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from inspect import getdoc

from statefold.interval import ArgumentError, Interval
from statefold.plans.archive import EventArchive
from statefold.plans.load import QualityError, load, load_with_quarantine
from statefold.plans.state import LAST_LOAD_WINS, LATEST_EVENT_WINS
from statefold.queries.catalog import JOBS
from statefold.schema import EVENT_LOG_SCHEMA
from statefold.session import build_session
from statefold.sources.arrivals import stream_json_events
from statefold.sources.existing import open_existing_table
from statefold.sources.json_lines import read_json_events
from statefold.sources.table import (
    FILE_FORMATS,
    MergeTarget,
    StateTable,
    choose_bucket_count,
)
from statefold.sources.transactional import TransactionalTable
from statefold.storage import qualify_path, get_size_bytes
from statefold.streaming.ingest import StateUpsert


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for a failed quality check, 2 for invalid arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.action(options)
    except ArgumentError as error:
        parser.error(str(error))
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _load(options: Namespace) -> None:
    """Validate the events in an interval and upsert each consumer's latest event into the table."""
    interval = Interval.from_arguments(options.times)
    source_path = options.events or options.archive or options.log
    table = _open_table(options, source_path)
    if options.archive:
        events = EventArchive(table.spark, source_path).events(interval)
    elif options.log:
        events = table.spark.read.schema(EVENT_LOG_SCHEMA).parquet(source_path)
    else:
        events = read_json_events(table.spark, source_path)
    settings = {
        "policy": LATEST_EVENT_WINS if options.newest_wins else LAST_LOAD_WINS,
        "max_age": options.max_age,
        "strict": options.strict,
        "preview": not options.no_preview,
    }
    if options.quarantine:
        settings["origin"] = qualify_path(table.spark, source_path)
        report, _ = load_with_quarantine(
            table, events, interval, options.quarantine, **settings
        )
    else:
        report = load(table, events, interval, **settings)
    print(
        f"Read {report.event_count:,} events of {report.change_count:,} consumers; "
        f"the table went from {report.rows_before:,} to {report.rows_after:,} rows."
    )


def _load_incremental(options: Namespace) -> None:
    """Merge event files that arrived since the last run, regardless of event time."""
    table = _open_table(options, options.events)
    job = StateUpsert(table, options.progress)
    events = stream_json_events(table.spark, options.events)
    if options.every:
        job.start(events, processingTime=f"{options.every} seconds").awaitTermination()
    else:
        job.catch_up(events)


def _archive(options: Namespace) -> None:
    """Add event files to an archive partitioned by month, so loads read only their interval."""
    spark = build_session()
    archive = EventArchive(spark, options.archive)
    if not archive.add(read_json_events(spark, options.events), options.delivery):
        print(
            f"The archive already holds the delivery {options.delivery}; nothing was added."
        )


def _truncate(options: Namespace) -> None:
    """Delete all rows without dropping the table."""
    _open_table(options).truncate()


def _list_superseded(options: Namespace) -> None:
    """List folders from earlier runs that the table no longer needs."""
    table = _open_table(options)
    if not isinstance(table, StateTable):
        raise ArgumentError(
            f"The files of {table.name} are its owner's or its format's business."
        )
    for folder in table.files.superseded():
        print(folder)


def _list_jobs(options: Namespace) -> None:
    """List the built-in jobs, or describe one."""
    if options.job:
        print(getdoc(JOBS[options.job]))
        return
    for name, job in JOBS.items():
        print(f"{name:31}{getdoc(job).splitlines()[0]}")


def _run_job(options: Namespace) -> None:
    """Run a built-in job on a dataset and show or write the result."""
    result = JOBS[options.job](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _open_table(options: Namespace, source_path: str | None = None) -> MergeTarget:
    """Open the target table. A new table's default bucket count depends on the source size."""
    spark = build_session()
    if options.using:
        return TransactionalTable.open(spark, options.table, options.using)
    if not options.location:
        if not spark.catalog.tableExists(options.table):
            raise ArgumentError(
                f"There is no table {options.table}; give --location or --using."
            )
        return open_existing_table(spark, options.table)
    storage_options = {}
    if source_path:
        buckets = options.buckets or choose_bucket_count(
            spark, get_size_bytes(spark, source_path)
        )
        storage_options = {"file_format": options.format, "buckets": buckets}
    return StateTable.open(spark, options.table, options.location, **storage_options)


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "statefold", description="Keep a consumer table current from events."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *, needs_table: bool
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if needs_table:
            subparser.add_argument(
                "--table", default="consumers", help="its name (default: consumers)"
            )
            group = subparser.add_mutually_exclusive_group()
            group.add_argument(
                "--location", help="keep the table in this folder, creating it there"
            )
            group.add_argument(
                "--using", metavar="FORMAT", help="or in a format with transactions"
            )
        return subparser

    def add_storage_arguments(add: Callable) -> None:
        add(
            "--format",
            choices=FILE_FORMATS,
            default="parquet",
            help="the format of a new table",
        )
        add(
            "--buckets",
            type=int,
            help="the buckets of a new table (default: by the input's size)",
        )

    events_kwargs = {"metavar": "FOLDER", "help": "the JSON-lines event files"}
    archive_kwargs = {"metavar": "FOLDER", "help": "the archive of events"}

    load_parser = add_command("load", _load, needs_table=True)
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--events", **events_kwargs)
    source_group.add_argument("--archive", **archive_kwargs)
    source_group.add_argument("--log", metavar="FOLDER", help="a Parquet log of events")
    add = load_parser.add_argument
    add_storage_arguments(add)
    add(
        "times",
        nargs="*",
        metavar="TIME",
        help="start and end in UTC, as 'yyyy-MM-dd HH:mm:ss' (default: 2020-01-01 and now)",
    )
    add(
        "--newest-wins",
        action="store_true",
        help="never let an event overwrite a newer row",
    )
    add(
        "--quarantine",
        metavar="FOLDER",
        help="set faulty events aside here and load the rest",
    )
    add(
        "--strict",
        action="store_true",
        help="refuse nulls in the table's NOT NULL columns",
    )
    add(
        "--max-age",
        type=_parse_hours,
        metavar="HOURS",
        help="demand an event this close to the end",
    )
    add(
        "--no-preview",
        action="store_true",
        help="keep rows, and so personal data, out of the log",
    )

    add = add_command("follow", _load_incremental, needs_table=True).add_argument
    add("--events", required=True, **events_kwargs)
    add_storage_arguments(add)
    add(
        "--progress",
        required=True,
        metavar="FOLDER",
        help="where progress and faulty events go",
    )
    add(
        "--every", type=int, metavar="SECONDS", help="keep running, and look this often"
    )

    add = add_command("archive", _archive, needs_table=False).add_argument
    add("--events", required=True, **events_kwargs)
    add("--archive", required=True, **archive_kwargs)
    add(
        "--delivery",
        required=True,
        help="a name for these files, so that a rerun doubles nothing",
    )

    add_command("truncate", _truncate, needs_table=True)
    add_command("superseded", _list_superseded, needs_table=True)

    add = add_command("jobs", _list_jobs, needs_table=False).add_argument
    add("job", nargs="?", choices=JOBS, metavar="JOB")

    add = add_command("run", _run_job, needs_table=False).add_argument
    add("job", choices=JOBS, metavar="JOB", help="a name that the command 'jobs' lists")
    add("--data", required=True, metavar="FOLDER", help="the dataset's Parquet tables")
    add("--output", metavar="FOLDER", help="a new folder for the result, as Parquet")
    return parser
