"""Daily job that updates the marts, runs data quality checks and publishes the reports."""

import logging
import operator
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession

from footfall.marts.catalog import MARTS, MartStore
from footfall.marts.namespace import refresh_namespaces
from footfall.marts.staging import flatten_events
from footfall.plans.merging import LOOKBACK_DAYS, MergeRules, lookback_start
from footfall.plans.quality import check_files, failed_checks
from footfall.plans.refresh import Refresh
from footfall.plans.run_log import Run, RunLog, RunStatus
from footfall.reports.dashboard import publish_reports
from footfall.sources.export import read_export
from footfall.threads import DEFAULT_THREADS, map_concurrently

log = logging.getLogger(__name__)


class UnfinishedRefreshError(RuntimeError):
    """A full refresh rebuilt only some marts, so a merge would leave them permanently inconsistent."""


def run_daily(
    spark: SparkSession,
    export_path: str,
    target: str,
    as_of: date,
    full_refresh: bool = False,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    null_safe: bool = False,
    strict: bool = False,
    threads: int = DEFAULT_THREADS,
    progress: Callable[[str], None] = log.info,
) -> Run:
    """Run the daily job, loading the export at `export_path` into the marts in `target`.

    Events dated `lookback_days` before `as_of` or later are merged into the marts. Missing marts,
    or all marts with `full_refresh`, are built from the entire export instead. A failed check marks
    the run as failed, but nothing is rolled back and the reports are still published.

    To resume an interrupted run, call this again with the same arguments: each merge is applied
    exactly once, and existing rows stay readable in the meantime. A partial full refresh must be
    completed or restarted before any merge.

    `null_safe` enables null-safe key matching. `strict` aborts the run on a duplicate parameter, an
    invalid date or a merge conflict; an aborted run can be resumed without `strict`.
    """
    start_date = None if full_refresh else lookback_start(as_of, lookback_days)
    events_df = read_export(spark, export_path)
    marts = MartStore(spark, target)
    run_log = RunLog(spark, target)
    if not full_refresh:
        _require_complete_refresh(marts, run_log.latest())
    run = run_log.begin(
        {
            "export": export_path,
            "as_of": as_of.isoformat(),
            "full_refresh": full_refresh,
            "lookback_days": lookback_days,
            "null_safe": null_safe,
        }
    )

    rules = MergeRules(null_safe, strict)
    Refresh(marts, events_df, start_date, rules, run.run_id, threads, progress).apply(
        strict_input=strict
    )
    refresh_namespaces(marts)
    mart_dfs = marts.read_all()

    def run_quality_checks() -> list[str]:
        results = check_files(flatten_events(events_df), mart_dfs, target)
        progress("checks stored")
        return failed_checks(results)

    def write_reports() -> None:
        publish_reports(mart_dfs, target, threads)
        progress("reports stored")

    failures, _ = map_concurrently(
        spark, operator.call, [run_quality_checks, write_reports], threads
    )
    return run_log.finish(run, failures)


def _require_complete_refresh(marts: MartStore, latest_run: Run | None) -> None:
    if (
        latest_run
        and latest_run.status == RunStatus.UNFINISHED
        and latest_run.arguments["full_refresh"]
    ):
        pending_marts = [
            mart.name
            for mart in MARTS
            if marts.table(mart).last_change() != latest_run.run_id
        ]
        if 0 < len(pending_marts) < len(MARTS):
            raise UnfinishedRefreshError(
                f"A full refresh stopped before {', '.join(pending_marts)}"
            )
