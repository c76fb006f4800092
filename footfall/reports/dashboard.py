"""Publish the reports as small tables so that dashboards never need to query the marts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.marts.catalog import (
    DAILY_METRICS,
    FUNNEL,
    PURCHASED_ITEMS,
    Mart,
    MartStore,
)
from footfall.marts.sessions import STEP_COLUMNS
from footfall.reports import figures
from footfall.sources.parquet import overwrite_table
from footfall.sources.scratch import materialize
from footfall.sources.totals import count_with_cache
from footfall.threads import DEFAULT_THREADS, map_concurrently


@dataclass(frozen=True)
class Report:
    """A report definition with its source mart and row label column (None for a scalar KPI)."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    mart: Mart
    label_column: str | None = None


REPORTS = (
    Report("total_revenue", figures.total_revenue, DAILY_METRICS),
    Report("items_purchased", figures.items_purchased, DAILY_METRICS),
    Report("conversion_rate", figures.conversion_rate, DAILY_METRICS),
    Report("avg_order_value", figures.avg_order_value, DAILY_METRICS),
    Report("bounced_sessions", figures.bounced_sessions, DAILY_METRICS),
    Report("top_items", figures.top_items, PURCHASED_ITEMS, "item_name"),
    Report("purchase_funnel", figures.purchase_funnel, FUNNEL, "funnel_step"),
    Report("revenue_by_date", figures.revenue_by_date, DAILY_METRICS, "event_date"),
    Report("visits_by_date", figures.visits_by_date, DAILY_METRICS, "event_date"),
    Report(
        "conversion_by_date", figures.conversion_by_date, DAILY_METRICS, "event_date"
    ),
)


def refresh_reports(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Publish the reports from the marts in `target` and return the stored tables."""
    required_marts = list({report.mart for report in REPORTS})
    return publish_reports(
        MartStore(spark, target).read_published(required_marts), target
    )


def publish_reports(
    marts: Mapping[Mart, DataFrame], target: str, threads: int = DEFAULT_THREADS
) -> dict[str, DataFrame]:
    """Overwrite the `reports/<name>` tables from the stored marts and return the stored tables.

    The funnel mart is scanned only for changed dates. The top items report needs a full scan of
    purchased items, because an order that appears on multiple dates is counted once.
    """
    # Most reports read the daily metrics, which are stored as one single-row file per date.
    # Materialize them once and coalesce to one partition to avoid further shuffles.
    daily = materialize(marts[DAILY_METRICS]).coalesce(1)
    step_flags = {column: col(column) for column in STEP_COLUMNS}
    step_counts = count_with_cache(
        marts[FUNNEL], step_flags, f"{target}/_counts/funnel_steps.json"
    )
    inputs = {**marts, DAILY_METRICS: daily, FUNNEL: step_counts}

    def publish_report(report: Report) -> tuple[str, DataFrame]:
        report_df = report.compute(inputs[report.mart])
        return report.name, overwrite_table(
            report_df, f"{target}/reports/{report.name}"
        )

    return dict(map_concurrently(daily.sparkSession, publish_report, REPORTS, threads))


def to_long_format(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union all reports into one table of report, row label, measure and value."""
    unpivoted_dfs = (
        _unpivot_report(report, report_dfs[report.name]) for report in REPORTS
    )
    return reduce(DataFrame.unionByName, unpivoted_dfs)


def _unpivot_report(report: Report, df: DataFrame) -> DataFrame:
    label = col(report.label_column) if report.label_column else lit(None)
    measures = [name for name in df.columns if name != report.label_column]
    wide_df = df.select(
        lit(report.name).alias("report"),
        label.cast("string").alias("row_label"),
        *(col(name).cast("double") for name in measures),
    )
    return wide_df.unpivot(["report", "row_label"], measures, "measure", "value")
