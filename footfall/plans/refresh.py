"""Full and incremental refresh of the stored marts from an export."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from footfall.marts.catalog import (
    DAILY_METRICS,
    EVENT_MARTS,
    MARTS,
    SESSIONS,
    TRANSACTIONS,
    EventMart,
    Mart,
    MartStore,
)
from footfall.marts.daily import daily_metrics
from footfall.marts.namespace import refresh_namespaces
from footfall.marts.staging import flatten_events
from footfall.plans.merging import MergeRules, merge_into
from footfall.reports.dashboard import refresh_reports
from footfall.sources.export import filter_date_range, require_valid_dates
from footfall.sources.files import Files
from footfall.sources.scratch import materialize
from footfall.threads import DEFAULT_THREADS, map_concurrently

log = logging.getLogger(__name__)


def build_rows(
    export: DataFrame,
    marts: Sequence[EventMart],
    strict: bool = False,
    threads: int = DEFAULT_THREADS,
) -> dict[EventMart, DataFrame]:
    """Build each mart from a materialized extract. Marts with the same extract share one scan."""
    staged = flatten_events(export, strict)
    extracts = list({mart.extract for mart in marts})
    results = map_concurrently(
        export.sparkSession,
        lambda extract: materialize(extract(staged, strict)),
        extracts,
        threads,
    )
    extract_dfs = dict(zip(extracts, results))
    return {mart: mart.project(extract_dfs[mart.extract]) for mart in marts}


def build_all_rows(export: DataFrame) -> dict[Mart, DataFrame]:
    """Build DataFrames for all five marts without writing the mart tables."""
    dfs = build_rows(export, EVENT_MARTS)
    return {**dfs, DAILY_METRICS: daily_metrics(dfs[SESSIONS], dfs[TRANSACTIONS])}


def republish(marts: MartStore) -> None:
    """Refresh any existing catalog namespaces and reports after a data correction."""
    refresh_namespaces(marts)
    if Files(marts.spark).exists(f"{marts.root}/reports"):
        refresh_reports(marts.spark, marts.root)


def daily_metrics_from_marts(
    marts: MartStore, dates: Sequence[date] | None = None
) -> DataFrame:
    """Compute daily metrics from stored sessions and transactions for `dates` (default: all)."""
    return daily_metrics(
        marts.table(SESSIONS).read(dates), marts.table(TRANSACTIONS).read(dates)
    )


@dataclass(frozen=True)
class Refresh:
    """A single full or incremental refresh of the marts.

    If `since` is set, events on or after that date are merged into each existing mart; any other
    mart is built from the full export. Each mart records the last `run_id` that modified it, so
    reapplying a refresh skips completed marts. `progress` is called after each persisted step.
    """

    marts: MartStore
    export: DataFrame
    since: date | None = None
    rules: MergeRules = MergeRules()
    run_id: str = field(default_factory=lambda: uuid4().hex)
    threads: int = DEFAULT_THREADS
    progress: Callable[[str], None] = log.info

    def apply(
        self, selected_marts: Sequence[Mart] = MARTS, strict_input: bool = False
    ) -> None:
        """Refresh the selected marts, updating the daily metrics last.

        With `strict_input`, an unparseable date or a duplicate event parameter raises an error.
        """
        pending = [
            mart for mart in selected_marts if not self._finish_earlier_attempt(mart)
        ]
        event_marts = [mart for mart in pending if isinstance(mart, EventMart)]
        dfs = self._event_rows(event_marts, strict_input)
        map_concurrently(
            self.marts.spark,
            lambda mart: self._write(mart, dfs[mart]),
            event_marts,
            self.threads,
        )
        if DAILY_METRICS in pending:
            self._write(DAILY_METRICS, self._daily_rows())

    def _finish_earlier_attempt(self, mart: Mart) -> bool:
        """Complete any interrupted publish and return whether this run already updated the mart."""
        table = self.marts.table(mart)
        table.publish()
        return table.last_change() == self.run_id

    def _is_merged(self, mart: Mart) -> bool:
        return self.since is not None and self.marts.table(mart).exists()

    def _event_rows(
        self, marts: Sequence[EventMart], strict: bool
    ) -> dict[EventMart, DataFrame]:
        to_merge = [mart for mart in marts if self._is_merged(mart)]
        to_rebuild = [mart for mart in marts if mart not in to_merge]
        dfs = {}
        if to_rebuild:
            dfs |= build_rows(self.export, to_rebuild, strict, self.threads)
        if to_merge:
            if strict:
                require_valid_dates(self.export)
            dfs |= build_rows(
                filter_date_range(self.export, self.since),
                to_merge,
                strict,
                self.threads,
            )
        return dfs

    def _daily_rows(self) -> DataFrame:
        if not self._is_merged(DAILY_METRICS):
            return daily_metrics_from_marts(self.marts)
        dates = [
            day
            for day in self.marts.table(SESSIONS).dates()
            if day and day >= self.since
        ]
        return materialize(daily_metrics_from_marts(self.marts, dates))

    def _write(self, mart: Mart, df: DataFrame) -> None:
        on_staged = partial(self.progress, f"{mart.name} staged")
        if self._is_merged(mart):
            merge_into(self.marts, mart, df, self.run_id, self.rules, on_staged)
        else:
            self.marts.table(mart).replace(df, self.run_id, on_staged)
        self.progress(f"{mart.name} stored")
