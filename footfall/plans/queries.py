"""Named queries that run the maintenance jobs on a data directory, writing to scratch storage.

The marts are first built from `event_export`; `event_reexport` simulates the next day's export.
Jobs that update multiple marts return the row count and control total per mart and date.
"""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from footfall.marts import catalog
from footfall.marts.catalog import Mart, MartStore, control_totals
from footfall.marts.namespace import publish_namespace
from footfall.marts.staging import flatten_events, parse_event_dates
from footfall.plans.backfill import backfill
from footfall.plans.daily_run import run_daily
from footfall.plans.erasure import erase
from footfall.plans.merging import MergeRules, lookback_start
from footfall.plans.quality import check_tables, trace_failures
from footfall.plans.refresh import Refresh, build_all_rows
from footfall.plans.shard_sync import sync_shards
from footfall.reports.dashboard import to_long_format, refresh_reports
from footfall.sources.export import ShardFolder
from footfall.sources.inputs import DEFAULT_AS_OF, input_path, read_input
from footfall.sources.scratch import materialize, new_scratch_dir


class _InjectedFailure(Exception):
    """Raised to abort the first attempt when simulating a restart."""


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five marts from the export, validate them and publish the reports."""
    return _run_initial_load(spark, data_dir).control_totals()


def daily_incremental_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the lookback window into all five marts, validate them and refresh the reports."""
    marts = _build_marts(spark, data_dir)
    run_daily(spark, input_path(data_dir, "event_reexport"), marts.root, as_of)
    return marts.control_totals()


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    stop_at: str = "purchased_items staged",
) -> DataFrame:
    """Inject a failure into the daily run mid-merge, then restart the run."""

    def inject_failure(step: str) -> None:
        if step == stop_at:
            raise _InjectedFailure(step)

    marts = _build_marts(spark, data_dir)
    export_path = input_path(data_dir, "event_reexport")
    with suppress(_InjectedFailure):
        run_daily(
            spark, export_path, marts.root, as_of, threads=1, progress=inject_failure
        )
        raise ValueError(f"The daily run has no step '{stop_at}'")
    run_daily(spark, export_path, marts.root, as_of)
    return marts.control_totals()


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 27),
    last: date = date(2024, 2, 28),
) -> DataFrame:
    """Backfill a date range in all marts from the re-export."""
    marts = _build_marts(spark, data_dir)
    backfill(spark, input_path(data_dir, "event_reexport"), marts.root, first, last)
    return marts.control_totals()


def sync_changed_shards(
    spark: SparkSession, data_dir: str, first: date = date(2024, 2, 27)
) -> DataFrame:
    """Sync the re-export to the daily shards, rebuild only changed dates and report the diff."""
    marts = _run_initial_load(spark, data_dir)
    shards = ShardFolder(spark, new_scratch_dir(spark))
    shards.add(read_input(spark, data_dir, "event_export"))
    export_path = input_path(data_dir, "event_reexport")
    return sync_shards(spark, shards.path, export_path, first, marts.root)


def publish_mart_catalog(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    namespace: str | None = None,
) -> DataFrame:
    """Register staging and the marts in the catalog; query them before and after a daily run."""
    marts = _run_initial_load(spark, data_dir)
    namespace = namespace or f"footfall_{uuid4().hex}"
    publish_namespace(
        spark, input_path(data_dir, "event_export"), marts.root, namespace
    )
    totals_before = _read_catalog_totals(spark, namespace, "before")
    run_daily(spark, input_path(data_dir, "event_reexport"), marts.root, as_of)
    return totals_before.union(_read_catalog_totals(spark, namespace, "after"))


def erase_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply visitor erasure requests to the marts and update the daily metrics."""
    marts = _build_marts(spark, data_dir)
    erase(marts, read_input(spark, data_dir, "erasure_requests"))
    return marts.control_totals()


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten reports from the stored marts and return them in long format."""
    return to_long_format(refresh_reports(spark, _build_marts(spark, data_dir).root))


def run_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on staging and the marts, and return the pass/fail results."""
    export = read_input(spark, data_dir, "event_export")
    return check_tables(
        flatten_events(export), build_all_rows(export), new_scratch_dir(spark)
    )


def trace_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates, visitors, sessions and transactions whose rows fail a check."""
    export = read_input(spark, data_dir, "event_export")
    return trace_failures(flatten_events(export), build_all_rows(export))


def merge_sessions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert sessions in the lookback window by date, visitor and session."""
    return _build_and_merge(spark, data_dir, [catalog.SESSIONS], [as_of])


def merge_sessions_null_safe(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert sessions on two consecutive days without duplicating rows with a null visitor ID."""
    days = [as_of - timedelta(days=1), as_of]
    return _build_and_merge(
        spark, data_dir, [catalog.SESSIONS], days, MergeRules(null_safe=True)
    )


def merge_transactions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Upsert purchases in the lookback window by date and transaction ID; quarantine conflicts."""
    return _build_and_merge(
        spark, data_dir, [catalog.TRANSACTIONS], [as_of], MergeRules(strict=strict)
    )


def merge_purchased_items(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Upsert line items in the lookback window by date, order and item; quarantine conflicts."""
    return _build_and_merge(
        spark, data_dir, [catalog.PURCHASED_ITEMS], [as_of], MergeRules(strict=strict)
    )


def merge_funnel(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert funnel step flags in the lookback window by date, visitor and session."""
    return _build_and_merge(spark, data_dir, [catalog.FUNNEL], [as_of])


def merge_daily_metrics(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Recompute metrics for the lookback window from the merged marts and upsert them by date."""
    required_marts = [catalog.SESSIONS, catalog.TRANSACTIONS, catalog.DAILY_METRICS]
    return _build_and_merge(spark, data_dir, required_marts, [as_of])


def _run_initial_load(spark: SparkSession, data_dir: str) -> MartStore:
    target = new_scratch_dir(spark)
    run_daily(
        spark,
        input_path(data_dir, "event_export"),
        target,
        DEFAULT_AS_OF,
        full_refresh=True,
    )
    return MartStore(spark, target)


def _read_catalog_totals(spark: SparkSession, namespace: str, phase: str) -> DataFrame:
    """Snapshot each table's current control totals, reading it by its qualified name."""
    marts = {mart: spark.table(f"{namespace}.{mart.name}") for mart in catalog.MARTS}
    by_date = parse_event_dates(spark.table(f"{namespace}.staging")).groupBy(
        lit("staging"), "event_date"
    )
    totals = control_totals(marts).union(
        by_date.agg(count("*"), count("ga_session_id"))
    )
    table_totals = totals.withColumnRenamed("mart", "table_name")
    return materialize(table_totals.select(lit(phase).alias("phase"), "*"))


def _build_marts(
    spark: SparkSession, data_dir: str, selected_marts: Sequence[Mart] = catalog.MARTS
) -> MartStore:
    marts = MartStore(spark, new_scratch_dir(spark))
    Refresh(marts, read_input(spark, data_dir, "event_export")).apply(selected_marts)
    return marts


def _build_and_merge(
    spark: SparkSession,
    data_dir: str,
    selected_marts: Sequence[Mart],
    run_dates: Sequence[date],
    rules: MergeRules = MergeRules(),
) -> DataFrame:
    """Build the selected marts, merge the re-export for each run date and return the last mart."""
    marts = _build_marts(spark, data_dir, selected_marts)
    reexport = read_input(spark, data_dir, "event_reexport")
    for as_of in run_dates:
        Refresh(marts, reexport, lookback_start(as_of), rules).apply(selected_marts)
    return marts.read(selected_marts[-1])
