"""Backfill dates that fall outside the daily lookback window."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.marts.catalog import DAILY_METRICS, EVENT_MARTS, MartStore
from footfall.plans.refresh import build_rows, republish, daily_metrics_from_marts
from footfall.sources.export import filter_date_range, read_export
from footfall.threads import map_concurrently


def backfill(
    spark: SparkSession, export_path: str, target: str, start_date: date, end_date: date
) -> None:
    """Rebuild all marts from the current export for `start_date` through `end_date`, inclusive.

    Unlike a merge, this deletes rows that are no longer in the export and clears dates that are
    missing from it entirely. Other dates are unchanged. The operation is idempotent.
    """
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    marts = MartStore(spark, target)
    marts.require_built()
    dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    rebuild_dates(
        marts,
        filter_date_range(read_export(spark, export_path), start_date, end_date),
        dates,
    )


def rebuild_dates(
    marts: MartStore, events_df: DataFrame, dates: Sequence[date]
) -> None:
    """Overwrite the given dates in all marts from `events_df` and republish downstream outputs."""
    mart_dfs = build_rows(events_df, EVENT_MARTS)
    map_concurrently(
        marts.spark,
        lambda mart: marts.table(mart).replace_dates(mart_dfs[mart], dates),
        mart_dfs,
    )
    marts.table(DAILY_METRICS).replace_dates(
        daily_metrics_from_marts(marts, dates), dates
    )
    republish(marts)
