"""Named queries that stream a data directory's export into a table and return it once caught up.

Rerunning a query with the same `target` resumes from the files it has not processed yet.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.export import stream_export
from footfall.sources.inputs import input_path
from footfall.sources.scratch import new_scratch_dir
from footfall.streaming import marts, monitors
from footfall.streaming.runner import LiveTable, read_staging, start_staging


def stream_stage_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten incoming events and write them to a staging table."""
    target = target or new_scratch_dir(spark)
    start_staging(_read_event_stream(spark, data_dir), target).awaitTermination()
    return read_staging(spark, target).drop("event_day")


def stream_sessions_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert into the sessions mart as events arrive."""
    return _catch_up_and_read(marts.LIVE_SESSIONS, spark, data_dir, target)


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update daily metrics incrementally, revising past days for late-arriving events."""
    return _catch_up_and_read(marts.LIVE_DAILY_METRICS, spark, data_dir, target)


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate purchases and revenue per hour, deduplicating redelivered purchases."""
    return _catch_up_and_read(monitors.HOURLY_REVENUE, spark, data_dir, target)


def stream_live_activity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count visitors, page views and purchases in 30-minute windows sliding every five minutes."""
    return _catch_up_and_read(monitors.LIVE_ACTIVITY, spark, data_dir, target)


def stream_checkout_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match each checkout with a purchase within an hour, and mark the rest as abandoned."""
    return _catch_up_and_read(monitors.CHECKOUT_OUTCOMES, spark, data_dir, target)


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_export(spark, input_path(data_dir, "event_export"))


def _catch_up_and_read(
    table: LiveTable, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    target = target or new_scratch_dir(spark)
    table.start(_read_event_stream(spark, data_dir), target).awaitTermination()
    return table.read(spark, target).drop(monitors.DAY_COLUMN)
