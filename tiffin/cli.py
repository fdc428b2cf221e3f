"""Command-line interface for streaming services, reports, table maintenance and batch jobs."""

import argparse
import os
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin import catalog
from tiffin.formats import FILE_FORMATS
from tiffin.functions.times import CALENDAR_COLUMNS
from tiffin.maintenance.compaction import compact
from tiffin.maintenance.daily_revenue import DailyRevenue
from tiffin.maintenance.erasure import erase_inactive_customers
from tiffin.maintenance.price_history import PriceHistory
from tiffin.maintenance.replay import backfill_orders
from tiffin.maintenance.retention import RETENTION, PingRetention
from tiffin.operators.mending import FIXES
from tiffin.plans.registry import JOBS
from tiffin.reports import REPORTS, ColumnReport, Report
from tiffin.session import build_session
from tiffin.settings import load_stream_setup
from tiffin.sinks.events import append_events
from tiffin.sinks.keyed import list_superseded_folders
from tiffin.sources.tables import read_log, read_time_range, read_parquet_table
from tiffin.streaming import active_orders, couriers, orders, restaurants, validation
from tiffin.streaming.ingest import start_archive, start_ingest, start_preview
from tiffin.streaming.runtime import supervise_queries

_LIVE_VIEWS = {
    "archive": start_archive,
    "validation": validation.start_validation,
    "hourly_orders": orders.start_hourly_orders,
    "unique_orders": orders.start_unique_orders,
    "enriched_orders": orders.start_enriched_orders,
    "order_status": orders.start_order_status,
    "active_orders": active_orders.start_active_orders,
    "overdue_orders": orders.start_overdue_orders,
    "restaurant_demand": restaurants.start_restaurant_demand,
    "leaderboard": restaurants.start_leaderboard,
    "rating_summary": restaurants.start_rating_summary,
    "restaurant_profiles": restaurants.start_restaurant_profiles,
    "courier_positions": couriers.start_courier_positions,
    "courier_sessions": couriers.start_courier_sessions,
}
_DERIVED_TABLES = {
    "prices": (PriceHistory, catalog.MENU_ITEMS),
    "revenue": (DailyRevenue, catalog.PLACED),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.handler(options)


def _ingest(options: argparse.Namespace) -> None:
    """Ingest topics into typed, time-partitioned tables."""
    setup = load_stream_setup(os.environ)
    spark = _create_session("ingest")
    partition_columns = (
        CALENDAR_COLUMNS[1:] if options.without_year else CALENDAR_COLUMNS
    )
    schemas = {topic: StructType.fromDDL(ddl) for topic, ddl in options.schema}
    topics = options.topics or (() if schemas else catalog.TOPICS)
    ingest_queries = start_ingest(
        spark, setup, [*topics, *schemas], options.format, partition_columns, schemas
    )
    preview_queries = start_preview(spark, setup, topics if options.preview else ())
    supervise_queries(chain(ingest_queries, preview_queries))


def _run_live_views(options: argparse.Namespace) -> None:
    """Run the streaming queries that maintain the selected live views."""
    setup = load_stream_setup(os.environ)
    spark = _create_session("live")
    supervise_queries(
        chain.from_iterable(_LIVE_VIEWS[view](spark, setup) for view in options.views)
    )


def _report(options: argparse.Namespace) -> None:
    """Print or save a report on an ingested table."""
    report_cls = REPORTS[options.subject]
    events = read_time_range(
        _create_session("report"),
        options.root,
        report_cls.topic,
        options.since,
        options.until,
    )
    _output_sections(report_cls(events), options)


def _explore(options: argparse.Namespace) -> None:
    """Print or save the summary, histogram and density of any table's numeric columns."""
    df = read_parquet_table(_create_session("explore"), options.table)
    _output_sections(ColumnReport(df, options.columns), options)


def _output_sections(report: Report, options: argparse.Namespace) -> None:
    for name, section in report.sections().items():
        print(name)
        _write_or_show(
            section, options.output and f"{options.output}/{name}", options.rows
        )


def _compact(options: argparse.Namespace) -> None:
    """Write a compacted copy of an ingested table, partitioned by year, month, day and hour."""
    time_range = options.since, options.until
    rows = compact(
        _create_session("compact"),
        options.topic,
        options.source,
        options.target,
        *time_range,
    )
    print(f"{rows} rows written to {options.target}")


def _append(options: argparse.Namespace) -> None:
    """Append a batch of typed events to an ingested table, even while a stream is writing to it."""
    schema = catalog.get_schema(options.topic)
    batch_df = read_parquet_table(_create_session("append"), options.source, schema)
    append_events(batch_df.select(*schema.names), options.target)


def _list_superseded(options: argparse.Namespace) -> None:
    """List a keyed table's superseded directories, which readers no longer need."""
    print(
        "\n".join(list_superseded_folders(_create_session("superseded"), options.table))
    )


def _backfill(options: argparse.Namespace) -> None:
    """Backfill missing orders from the message log into an order table."""
    backfill_orders(read_log(_create_session("backfill"), options.root), options.target)


def _refresh(options: argparse.Namespace) -> None:
    """Merge ingested events into the price history or daily revenue table."""
    spark = _create_session("refresh")
    table_cls, topic = _DERIVED_TABLES[options.table]
    events = read_time_range(spark, options.root, topic, options.since, options.until)
    table_cls(spark, options.target).merge(events)


def _replay_quarantine(options: argparse.Namespace) -> None:
    """Apply fixes to quarantined messages and accept those that then pass validation."""
    fixes = [FIXES[name] for name in options.fixes]
    validation.recover_quarantined(_create_session("recover"), options.root, fixes)


def _roll_up_old_pings(options: argparse.Namespace) -> None:
    """Roll up expired location pings into daily summaries and list files that can be deleted."""
    retention = PingRetention(_create_session("retire"), options.table, options.summary)
    for file in retention.retire(
        options.as_of or datetime.now(UTC), timedelta(days=options.days)
    ):
        print(file)


def _erase_dormant_customers(options: argparse.Namespace) -> None:
    """Rewrite the customer tables without inactive customers and list the files to delete."""
    for file in erase_inactive_customers(
        _create_session("erase"), options.root, options.target, options.cutoff
    ):
        print(file)


def _run_job(options: argparse.Namespace) -> None:
    """Run a registered job."""
    _write_or_show(
        JOBS[options.job](_create_session(options.job), options.root),
        options.output,
        options.rows,
    )


def _list_jobs(options: argparse.Namespace) -> None:
    """List the registered jobs."""
    print(
        "\n".join(
            f"{name:34}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        )
    )


def _create_session(job_name: str) -> SparkSession:
    return build_session(f"tiffin {job_name}", os.environ.get("SPARK_MASTER"))


def _write_or_show(df: DataFrame, path: str | None, rows: int) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(rows, truncate=40)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(handler=handler)
        return command_parser

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("--topics", nargs="+", choices=catalog.TOPICS, metavar="TOPIC")
    ingest.add_argument(
        "--schema",
        nargs=2,
        action="append",
        default=[],
        metavar=("TOPIC", "COLUMNS"),
        help="land any topic with these columns, such as 'timestamp timestamp, node string'",
    )
    ingest.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    ingest.add_argument(
        "--without-year", action="store_true", help="omit the year folders"
    )
    ingest.add_argument(
        "--preview", action="store_true", help="print rows of each micro-batch"
    )

    add_command("live", _run_live_views).add_argument(
        "views", nargs="+", choices=_LIVE_VIEWS
    )

    report = add_command("report", _report)
    run = add_command("run", _run_job)
    refresh = add_command("refresh", _refresh)
    backfill = add_command("backfill", _backfill)
    compaction = add_command("compact", _compact)
    append = add_command("append", _append)
    explore = add_command("explore", _explore)
    superseded = add_command("superseded", _list_superseded)
    recover = add_command("recover", _replay_quarantine)
    retire = add_command("retire", _roll_up_old_pings)
    erase = add_command("erase", _erase_dormant_customers)
    report.add_argument("subject", choices=REPORTS)
    run.add_argument("job", choices=JOBS, metavar="job", help="see the list command")
    refresh.add_argument("table", choices=_DERIVED_TABLES)
    for subparser in (report, run, refresh, backfill, recover, erase):
        subparser.add_argument("root", help="the folder that holds the tables")
    for subparser in (report, refresh, compaction):
        subparser.add_argument(
            "--since",
            type=_parse_timestamp,
            help="first instant; ISO-8601, UTC by default",
        )
        subparser.add_argument(
            "--until", type=_parse_timestamp, help="first instant that is left out"
        )
    for subparser in (report, run, explore):
        subparser.add_argument(
            "--output", help="write Parquet to this new folder instead of printing"
        )
        subparser.add_argument(
            "--rows", type=int, default=25, help="how many rows to print"
        )
    refresh.add_argument("target", help="the folder in which the derived table is kept")
    backfill.add_argument("target", help="the order table to complete")

    for subparser in (compaction, append):
        subparser.add_argument("topic", choices=catalog.TOPICS, metavar="topic")
        subparser.add_argument("source", help="the table to read")
    compaction.add_argument("target", help="a new folder for the copy")
    append.add_argument("target", help="the table to add to")
    for subparser in (explore, superseded, retire):
        subparser.add_argument("table", help="the table's folder")
    explore.add_argument("columns", nargs="+")

    recover.add_argument(
        "fixes", nargs="+", choices=FIXES, help="applied in the order given"
    )
    retire.add_argument(
        "summary", help="the folder in which the daily summaries are kept"
    )
    retire.add_argument(
        "--days", type=float, default=RETENTION.days, help="how long pings stay"
    )
    retire.add_argument(
        "--as-of", type=_parse_timestamp, help="the instant to count back from; now"
    )
    erase.add_argument("target", help="a new folder for the tables")
    erase.add_argument(
        "cutoff", type=_parse_timestamp, help="customers not seen since then are erased"
    )

    add_command("list", _list_jobs)
    return parser
