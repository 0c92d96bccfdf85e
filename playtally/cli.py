"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.functions.html import Layout
from playtally.functions.times import utc_today
from playtally.operators.reports import REPORT_TEMPLATE, Mailing
from playtally.plans import (
    delivery,
    exporting,
    fetch,
    ingest,
    maintenance,
    reporting,
    setup,
    signups,
)
from playtally.queries import all_queries
from playtally.session import build_session
from playtally.sources.catalog import get_core_tables, register_tables
from playtally.sources.database import Database
from playtally.sources.export import Export
from playtally.sources.landing import read_pages, stream_pages
from playtally.sources.music_service import Paging
from playtally.sources.warehouse import Warehouse
from playtally.streaming import charts, pipeline

Args = argparse.Namespace

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Shared argument definitions; each subcommand selects the ones it accepts.
_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--export": {
        "required": True,
        "help": "folder with one NAME.parquet for each table",
    },
    "--landing": {"required": True, "help": "folder of response pages as JSON Lines"},
    "--records": {"required": True, "help": "folder of flat records as JSON"},
    "--batches": {"required": True, "help": "Parquet path of staged batches"},
    "--signups": {"required": True, "help": "Parquet path of sign-ups"},
    "--reports": {"required": True, "help": "Parquet path of reports"},
    "--plays": {
        "required": True,
        "help": "folder in which Parquet files of plays arrive",
    },
    "--database": {
        "default": "playtally",
        "help": "catalog database that names the tables",
    },
    "--service": {
        "required": True,
        "type": resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "the client",
    },
    "--sender": {"required": True, "help": "address that messages come from"},
    "--subject": {"required": True, "help": "subject of the messages"},
    "--as-of": {**_DATE_OPTION, "help": "run date; today if left out"},
    "--dates": {
        **_DATE_OPTION,
        "nargs": "+",
        "help": "the dates to work on; all if left out",
    },
    "--weeks": {
        **_DATE_OPTION,
        "nargs": 2,
        "help": "first and last Sunday; all weeks if left out",
    },
    "first": {**_DATE_OPTION, "help": "first Sunday"},
    "last": {**_DATE_OPTION, "help": "last Sunday"},
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "time with a zone; the last UTC midnight if left out",
    },
    "--slots": {"type": int, "default": Paging.slots, "help": "requests for each user"},
    "--step-ms": {
        "type": int,
        "default": Paging.step_ms,
        "help": "how far the cursor moves back",
    },
    "--page-size": {
        "type": int,
        "default": Paging.page_size,
        "help": "plays asked for in one request",
    },
    "--append": {
        "action": "store_true",
        "help": "append without comparing with the stored plays",
    },
    "--multiline": {"action": "store_true", "help": "each file holds one JSON array"},
    "--pooled": {
        "action": "store_true",
        "help": "one chart over everybody's plays, for the default user",
    },
    "file": {"type": Path, "help": "local file that holds the template"},
    "source": {
        "choices": ["play_history", "users", "stored_reports", "templates"],
        "help": "the table to copy",
    },
    "--table": {"required": True, "help": "its name in the database"},
    "--tables": {
        "required": True,
        "nargs": 4,
        "metavar": ("HISTORY", "USERS", "REPORTS", "TEMPLATES"),
        "help": "their names in the database",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "most connections at once",
    },
    "--files-per-batch": {
        "type": int,
        "default": 10_000,
        "help": "most files that one batch takes",
    },
    "--every": {
        "help": "keep running at this interval, like '5 minutes'; else end once caught up"
    },
}

_JOBS: list[tuple[Callable[[Warehouse, Args], None], Sequence[str]]] = []


def _register_job(*options: str):
    """Register the decorated function as a subcommand, using its name as the command and its docstring as help."""

    def decorator(job):
        _JOBS.append((job, options))
        return job

    return decorator


@_register_job("--export", "--database")
def _create_tables(warehouse: Warehouse, args: Args) -> None:
    """Create the core tables and populate the empty ones from an export."""
    export = Export(warehouse.spark, args.export)
    sources = {name: export.read(name) for name in get_core_tables(warehouse)}
    setup.create_tables(sources, warehouse, args.database).show(truncate=False)


@_register_job("--tables", "--connections", "--database")
def _import_tables(warehouse: Warehouse, args: Args) -> None:
    """Create the core tables and populate the empty ones from the database at PLAYTALLY_JDBC_URL."""
    database = _get_database(warehouse, args)
    partition_columns = {
        "play_history": "user_id",
        "users": "id",
        "stored_reports": "user_id",
    }
    table_pairs = zip(get_core_tables(warehouse), args.tables)
    sources = {
        name: database.read(jdbc_table, partition_columns.get(name))
        for name, jdbc_table in table_pairs
    }
    setup.create_tables(sources, warehouse, args.database).show(truncate=False)


@_register_job("file")
def _set_template(warehouse: Warehouse, args: Args) -> None:
    """Validate a template and set it as the report template."""
    template = args.file.read_text(encoding="utf-8")
    Layout.from_template(template)
    warehouse.templates.upsert(
        warehouse.templates.rows([(REPORT_TEMPLATE, template)]), ["name"]
    )


@_register_job("--database")
def _refresh_catalog(warehouse: Warehouse, args: Args) -> None:
    """Register newly added partitions in the catalog."""
    register_tables(warehouse, args.database)


@_register_job("--signups")
def _take_signups(warehouse: Warehouse, args: Args) -> None:
    """Upsert renewed authorisations into the users table, then register new users."""
    signups_df = _read_parquet(warehouse, schemas.SIGNUPS, args.signups)
    signups.upsert_users(signups_df, warehouse)
    signups.register_users(signups_df, warehouse)


@_register_job(
    "--landing", "--service", "--run-at", "--slots", "--step-ms", "--page-size"
)
def _fetch(warehouse: Warehouse, args: Args) -> None:
    """Fetch every user's recent plays and write the responses to the landing directory."""
    run_at = args.run_at or datetime.combine(utc_today(), time(), UTC)
    paging = Paging(args.slots, args.step_ms, args.page_size)
    fetch.fetch_pages(
        warehouse.users.read(), args.service, args.landing, run_at, paging
    )


@_register_job("--landing", "--append")
def _ingest(warehouse: Warehouse, args: Args) -> None:
    """Load landed pages into the play history."""
    ingest_fn = ingest.daily_ingest_append if args.append else ingest.daily_ingest
    ingest_fn(args.landing, warehouse.users.read(), warehouse)


@_register_job("--landing", "--records")
def _transform(warehouse: Warehouse, args: Args) -> None:
    """Flatten landed pages into records and write them to a new directory."""
    ingest.transform_pages(
        read_pages(warehouse.spark, args.landing), args.records, warehouse
    )


@_register_job("--records", "--multiline")
def _load_records(warehouse: Warehouse, args: Args) -> None:
    """Append a directory of flat records to the play history."""
    ingest.load_record_files(
        args.records, warehouse.users.read(), warehouse, args.multiline
    )


@_register_job("--batches")
def _load_batches(warehouse: Warehouse, args: Args) -> None:
    """Append staged batches to the play history, skipping those already loaded."""
    ingest.load_records(
        _read_parquet(warehouse, schemas.BATCHES, args.batches),
        warehouse.users.read(),
        warehouse,
    )


@_register_job("--sender", "--subject", "--as-of", "--pooled")
def _report(warehouse: Warehouse, args: Args) -> None:
    """Store the charts for the last seven days and queue their messages."""
    report_fn = reporting.week_report_global if args.pooled else reporting.week_report
    report_fn(
        warehouse.history.read(),
        warehouse.users.read(),
        warehouse,
        _load_mailing(warehouse, args),
        args.as_of,
    )


@_register_job("--landing", "--sender", "--subject", "--as-of")
def _ingest_then_report(warehouse: Warehouse, args: Args) -> None:
    """Run the full Sunday pipeline: ingest landed pages, then generate reports."""
    mailing = _load_mailing(warehouse, args)
    reporting.ingest_then_report(
        args.landing, warehouse.users.read(), warehouse, mailing, args.as_of
    )


@_register_job("--reports", "--as-of")
def _store_reports(warehouse: Warehouse, args: Args) -> None:
    """Append externally generated reports, rejecting malformed reports and those for unknown users."""
    reports = _read_parquet(warehouse, schemas.REPORTS, args.reports)
    users = warehouse.users.read()
    reporting.store_checked_reports(
        reports, users, warehouse.reports, warehouse.refused_reports, args.as_of
    )


@_register_job("--sender", "--subject", "--dates")
def _queue(warehouse: Warehouse, args: Args) -> None:
    """Queue a message for each stored report that does not have one yet."""
    reports = warehouse.reports.read(args.dates)
    reporting.queue_messages(
        reports, warehouse.users.read(), warehouse, _load_mailing(warehouse, args)
    )


@_register_job("--service", "--dates")
def _deliver(warehouse: Warehouse, args: Args) -> None:
    """Send queued messages and show counts by delivery outcome."""
    delivery.deliver_outbox(warehouse, args.service, args.dates)
    delivery.delivery_status(warehouse, args.dates).groupBy("outcome").count().show()


@_register_job("first", "last")
def _catch_up(warehouse: Warehouse, args: Args) -> None:
    """Generate and store the reports for missed Sunday runs."""
    reporting.catch_up_reports(
        warehouse.history.read(),
        warehouse.users.read(),
        warehouse,
        args.first,
        args.last,
    )


@_register_job("--weeks")
def _backfill(warehouse: Warehouse, args: Args) -> None:
    """Backfill every user's charts for past weeks."""
    reporting.backfill_weeks(warehouse.history.read(), warehouse, args.weeks)


@_register_job("--batches")
def _restate(warehouse: Warehouse, args: Args) -> None:
    """Recompute reports affected by staged late-arriving plays. Run this before loading those plays."""
    batches = _read_parquet(warehouse, schemas.BATCHES, args.batches)
    reporting.restate_late_weeks(batches, warehouse.history.read(), warehouse)


@_register_job()
def _compact(warehouse: Warehouse, _: Args) -> None:
    """Rewrite the play history with duplicates removed."""
    maintenance.compact_history(warehouse).groupBy().sum(
        "rows_before", "rows_after"
    ).show()


@_register_job("source", "--table", "--dates", "--connections")
def _export_table(warehouse: Warehouse, args: Args) -> None:
    """Export the rows of a core table that are missing from the database at PLAYTALLY_JDBC_URL."""
    source = get_core_tables(warehouse)[args.source]
    if args.dates and not source.partition:
        raise SystemExit(f"{args.source} has no dates")
    exporting.export_new_rows(
        source,
        _get_database(warehouse, args),
        args.table,
        warehouse.exported_dates,
        args.dates,
    )


@_register_job("--landing", "--files-per-batch", "--every")
def _stream_ingest(warehouse: Warehouse, args: Args) -> None:
    """Ingest pages as they arrive in the landing directory."""
    pages = stream_pages(warehouse.spark, args.landing, args.files_per_batch)
    pipeline.stream_ingest(
        pages, warehouse.users.read, warehouse, args.every
    ).awaitTermination()


@_register_job("--landing", "--files-per-batch", "--every")
def _stream_fetch_state(warehouse: Warehouse, args: Args) -> None:
    """Track each user's requests, failures and latest play as pages arrive."""
    pages = stream_pages(warehouse.spark, args.landing, args.files_per_batch)
    pipeline.stream_fetch_state(pages, warehouse, args.every).awaitTermination()


@_register_job("--sender", "--subject", "--every")
def _stream_outbox(warehouse: Warehouse, args: Args) -> None:
    """Queue a message for each report as it is stored."""
    reports = warehouse.reports.stream()
    mailing = _load_mailing(warehouse, args)
    pipeline.stream_outbox(
        reports, warehouse.users.read, warehouse, mailing, args.every
    ).awaitTermination()


@_register_job("--plays", "--files-per-batch", "--every")
def _stream_week_counts(warehouse: Warehouse, args: Args) -> None:
    """Maintain weekly play counts per user and artist."""
    charts.stream_week_counts(
        _read_plays_stream(warehouse, args), warehouse, args.every
    ).awaitTermination()


@_register_job("--plays", "--files-per-batch", "--every")
def _stream_closed_weeks(warehouse: Warehouse, args: Args) -> None:
    """Store each user's weekly chart once the week's window closes."""
    charts.stream_closed_weeks(
        _read_plays_stream(warehouse, args), warehouse, every=args.every
    ).awaitTermination()


@_register_job("--plays", "--as-of", "--files-per-batch", "--every")
def _stream_top_artists(warehouse: Warehouse, args: Args) -> None:
    """Maintain every user's current artist chart."""
    plays = _read_plays_stream(warehouse, args)
    charts.stream_top_artists(
        plays, warehouse, args.as_of, args.every
    ).awaitTermination()


@_register_job("--plays", "--files-per-batch", "--every")
def _stream_trailing_songs(warehouse: Warehouse, args: Args) -> None:
    """Maintain the trailing seven-day song chart for each day."""
    charts.stream_trailing_songs(
        _read_plays_stream(warehouse, args), warehouse, every=args.every
    ).awaitTermination()


def _read_parquet(warehouse: Warehouse, schema: StructType, path: str) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)


def _read_plays_stream(warehouse: Warehouse, args: Args) -> DataFrame:
    reader = warehouse.spark.readStream.schema(schemas.PLAYS).option(
        "maxFilesPerTrigger", args.files_per_batch
    )
    return reader.parquet(args.plays, recursiveFileLookup=True)


def _get_database(warehouse: Warehouse, args: Args) -> Database:
    return Database(warehouse.spark, os.environ["PLAYTALLY_JDBC_URL"], args.connections)


def _load_mailing(warehouse: Warehouse, args: Args) -> Mailing:
    return Mailing.load(warehouse.templates.read(), args.sender, args.subject)


def _run_query(spark: SparkSession, args: Args) -> None:
    query = all_queries()[args.name]
    accepted_params = inspect.signature(query).parameters.keys()
    query_kwargs = {
        name: value
        for name in ("as_of", "cut", "root")
        if (value := getattr(args, name))
    }
    if unsupported := query_kwargs.keys() - accepted_params:
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    result = query(
        spark,
        args.export,
        **dict.fromkeys(accepted_params & {"as_of", "cut"}, utc_today()) | query_kwargs,
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtally", description="Listening-history jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job, options in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.strip("_").replace("_", "-"), help=job.__doc__
        )
        job_parser.set_defaults(run=job)
        for option in ("--warehouse", *options):
            job_parser.add_argument(option, **_OPTIONS[option])
    query_parser = subparsers.add_parser(
        "query", help="Run one named query on an export or a warehouse."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--export", **_OPTIONS["--export"])
    query_parser.add_argument(
        "--as-of",
        **_DATE_OPTION,
        help="run date, for a query that has one; today if left out",
    )
    query_parser.add_argument(
        "--cut",
        **_DATE_OPTION,
        help="a model learns from the plays up to this midnight; today if left out",
    )
    query_parser.add_argument(
        "--root", help="warehouse for what the query writes; a new one if left out"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result; else its first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the command, creating a Spark session if `spark` is not provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    spark = spark or build_session()
    if args.command == "query":
        _run_query(spark, args)
    else:
        args.run(Warehouse(spark, args.warehouse), args)
