"""Build and maintain a web shop's event marts on Spark."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from pathlib import Path

from footfall.audits.consistency import inconsistencies
from footfall.audits.deliveries import screen_export
from footfall.audits.stored import audit_marts
from footfall.marts.catalog import MartStore
from footfall.marts.namespace import publish_namespace
from footfall.marts.staging import flatten_events
from footfall.named_queries import named_queries
from footfall.plans.backfill import backfill
from footfall.plans.daily_run import run_daily
from footfall.plans.erasure import erase
from footfall.plans.merging import LOOKBACK_DAYS
from footfall.plans.quality import check_files, failed_checks
from footfall.plans.shard_sync import sync_shards
from footfall.reports.dashboard import refresh_reports
from footfall.session import build_session
from footfall.sources.export import ShardFolder, read_export, stream_export
from footfall.sources.json_lines import LineLoader, read_lines
from footfall.sources.parquet import overwrite_table
from footfall.sources.pseudonyms import MIN_CITY_VISITORS, write_pseudonymized
from footfall.streaming.tables import STREAMS
from footfall.threads import DEFAULT_THREADS

# Exit code for a job that completed but had a failing check. Errors exit with 1 or 2.
EXIT_CHECK_FAILED = 3

MAX_DISPLAY_ROWS = 50

LOCATIONS = {
    "export": "the raw event export: a Parquet file, folder or glob",
    "target": "the folder in which the tables are kept",
    "shards": "the folder with one subfolder events_<date> per day",
    "lines": "JSON-lines files: a file, folder or glob",
    "requests": "Parquet files with a user_pseudo_id column",
    "data": "a folder with event_export.parquet and the other inputs",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.handler(args) or 0


def _run(args: Namespace) -> int:
    """Update the marts, check them and publish the reports."""
    result = run_daily(
        build_session(),
        args.export,
        args.target,
        args.as_of or datetime.now(UTC).date(),
        args.full_refresh,
        lookback_days=args.lookback_days,
        null_safe=args.null_safe,
        strict=args.strict,
        threads=args.threads,
    )
    print(json.dumps(asdict(result), indent=2))
    return EXIT_CHECK_FAILED if result.failed_checks else 0


def _check(args: Namespace) -> int:
    """Run the data-quality checks on an export and the stored marts."""
    spark = build_session()
    staged = flatten_events(read_export(spark, args.export))
    results = check_files(
        staged, MartStore(spark, args.target).read_published(), args.target
    )
    results.show(MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_CHECK_FAILED if failed_checks(results) else 0


def _reports(args: Namespace) -> None:
    """Publish the dashboard reports from the stored marts."""
    refresh_reports(build_session(), args.target)


def _backfill(args: Namespace) -> None:
    """Rebuild a date range in all marts."""
    backfill(build_session(), args.export, args.target, args.first, args.last)


def _erase(args: Namespace) -> None:
    """Delete visitors from the marts and correct the daily metrics."""
    spark = build_session()
    erase(MartStore(spark, args.target), spark.read.parquet(args.requests))


def _ingest(args: Namespace) -> None:
    """Load JSON lines into the raw_events table and quarantine invalid records."""
    spark = build_session()
    LineLoader(spark, args.target).load(read_lines(spark, args.lines))


def _screen(args: Namespace) -> None:
    """Split an export into accepted and quarantined events."""
    error_counts = screen_export(build_session().read.parquet(args.export), args.target)
    error_counts.orderBy("received_date", ascending=False).show(MAX_DISPLAY_ROWS)


def _shard(args: Namespace) -> None:
    """Copy an export into daily shards so that a daily run reads only the most recent ones."""
    spark = build_session()
    ShardFolder(spark, args.target).add(read_export(spark, args.export))


def _sync(args: Namespace) -> None:
    """Sync the daily shards with a newer export and rebuild the changed dates."""
    sync_args = args.shards, args.export, args.first, args.target
    sync_shards(build_session(), *sync_args).orderBy("event_date").show(
        MAX_DISPLAY_ROWS
    )


def _audit(args: Namespace) -> None:
    """Report the dates on which stored marts fail checks, are inconsistent or need a rebuild."""
    spark = build_session()
    as_of = args.as_of or datetime.now(UTC).date()
    audits = {
        "audit_findings": audit_marts(
            spark, args.target, args.export, as_of, args.first
        ),
        "inconsistencies": inconsistencies(MartStore(spark, args.target).read_all()),
    }
    for name, findings in audits.items():
        stored = overwrite_table(findings, f"{args.target}/{name}")
        stored.orderBy("event_date", ascending=False).show(MAX_DISPLAY_ROWS)


def _publish(args: Namespace) -> None:
    """Register staging and the marts in the catalog; later runs keep them up to date."""
    publish_namespace(build_session(), args.export, args.target, args.namespace)


def _pseudonymize(args: Namespace) -> None:
    """Copy an export with ids pseudonymized, query strings removed and rare cities suppressed."""
    secret = args.secret_file.read_text(encoding="utf-8").strip()
    write_pseudonymized(
        build_session(), args.export, args.target, secret, args.visitors
    )


def _stream(args: Namespace) -> None:
    """Run a streaming query that updates a table as files are added to the export."""
    event_stream = stream_export(build_session(), args.export)
    STREAMS[args.table](event_stream, args.target, args.interval).awaitTermination()


def _query(args: Namespace) -> None:
    """Run a named query on a data directory."""
    result = named_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _list(args: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *locations: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=LOCATIONS[location]
            )
        return subparser

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    run_parser = add_command("run", _run, "export", "target")
    run_parser.add_argument(
        "--as-of", **date_kwargs, help="the day of the run; today in UTC if left out"
    )
    run_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild instead of merging"
    )
    run_parser.add_argument(
        "--lookback-days", type=int, default=LOOKBACK_DAYS, help="days to reprocess"
    )
    run_parser.add_argument(
        "--null-safe", action="store_true", help="let null key parts match"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop on doubtful events or conflicts"
    )
    run_parser.add_argument(
        "--threads", type=int, default=DEFAULT_THREADS, help="tables written at once"
    )

    add_command("check", _check, "export", "target")
    add_command("reports", _reports, "target")

    backfill_parser = add_command("backfill", _backfill, "export", "target")
    backfill_parser.add_argument(
        "--first", **date_kwargs, required=True, help="the first date to rebuild"
    )
    backfill_parser.add_argument(
        "--last", **date_kwargs, required=True, help="the last date to rebuild"
    )

    add_command("erase", _erase, "requests", "target")
    add_command("ingest", _ingest, "lines", "target")
    add_command("screen", _screen, "export", "target")
    add_command("shard", _shard, "export", "target")

    sync_parser = add_command("sync", _sync, "shards", "export", "target")
    sync_parser.add_argument(
        "--first", **date_kwargs, required=True, help="the first date delivered in full"
    )

    audit_parser = add_command("audit", _audit, "export", "target")
    audit_parser.add_argument(
        "--as-of", **date_kwargs, help="the day of the next run; today if left out"
    )
    audit_parser.add_argument(
        "--first", **date_kwargs, required=True, help="the first date to compare"
    )

    publish_parser = add_command("publish", _publish, "export", "target")
    publish_parser.add_argument(
        "--namespace", required=True, help="such as shop, for shop.sessions"
    )

    pseudonymize_parser = add_command("pseudonymize", _pseudonymize, "export", "target")
    pseudonymize_parser.add_argument(
        "--secret-file", type=Path, required=True, help="holds the secret"
    )
    pseudonymize_parser.add_argument(
        "--visitors", type=int, default=MIN_CITY_VISITORS, help="least per city"
    )

    stream_parser = add_command("stream", _stream, "export", "target")
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; else it stops once it is current"
    )

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="name", help="see `footfall list`"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; else its top is shown"
    )

    add_command("list", _list)
    return parser
