"""Live tables for monitoring the shop by event time. Each is partitioned by `utc_date`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lag,
    least,
    lit,
    when,
)

from footfall.functions.dates import (
    HOUR,
    MINUTE,
    subtract_micros,
    elapsed_micros,
    slot_start,
    time_slot,
    utc_date,
)
from footfall.functions.events import has_event_name
from footfall.functions.nulls import all_not_null
from footfall.marts.purchases import is_transaction
from footfall.operators.ordered import SlicedWindow
from footfall.streaming.buckets import BUCKET
from footfall.streaming.runner import LiveTable

DAY_COLUMN = "utc_date"

ACTIVITY_WINDOW = 30 * MINUTE
ACTIVITY_SLIDE = 5 * MINUTE
CHECKOUT_TIME_LIMIT = 60 * MINUTE

_PURCHASE_DEDUP_KEY = (
    "event_timestamp",
    "user_pseudo_id",
    "transaction_id",
    "revenue_usd",
)
_SLIDES_PER_WINDOW = ACTIVITY_WINDOW // ACTIVITY_SLIDE
_ACTIVITY_COUNTS = ("events", "page_views", "purchases")


def _deduplicate_purchases(staged: DataFrame) -> DataFrame:
    purchases = staged.filter(is_transaction()).select(*_PURCHASE_DEDUP_KEY).distinct()
    return purchases.withColumn(DAY_COLUMN, utc_date("event_timestamp"))


def _compute_hourly_subtotals(purchases: DataFrame) -> DataFrame:
    hour = slot_start(time_slot("event_timestamp", HOUR), HOUR)
    columns = {
        "hour_start": hour,
        "purchases": lit(1),
        "largest_usd": col("revenue_usd"),
    }
    return _aggregate_hourly_revenue(purchases.withColumns(columns), BUCKET)


def _aggregate_hourly_revenue(metrics: DataFrame, *extra_keys: str) -> DataFrame:
    return metrics.groupBy(DAY_COLUMN, "hour_start", *extra_keys).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.max("largest_usd").alias("largest_usd"),
    )


def _count_visitor_activity(staged: DataFrame) -> DataFrame:
    """Count events per visitor and five-minute step, repeated for each hour its windows start in."""
    step = time_slot("event_timestamp", ACTIVITY_SLIDE).alias("step")
    counts = staged.groupBy("user_pseudo_id", step).agg(
        count("*").alias("events"),
        count_if(has_event_name("page_view")).alias("page_views"),
        count_if(has_event_name("purchase")).alias("purchases"),
    )
    hours = (
        _slide_hour(col("step") - offset) for offset in (0, _SLIDES_PER_WINDOW - 1)
    )
    exploded = counts.withColumn("hour", explode(array_distinct(array(*hours))))
    return exploded.withColumn(DAY_COLUMN, utc_date(slot_start(col("hour"), HOUR)))


def _slide_hour(step: Column) -> Column:
    return time_slot(slot_start(step, ACTIVITY_SLIDE), HOUR)


def _sum_activity_counts(df: DataFrame, *keys: str) -> DataFrame:
    metric_columns = df.drop(DAY_COLUMN, BUCKET, *keys).columns
    return df.groupBy(DAY_COLUMN, *keys).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def _aggregate_live_activity(steps: DataFrame) -> DataFrame:
    """Count events and exact distinct visitors per sliding window and bucket.

    A visitor is counted at their first step in each window: the one where the gap since their
    previous step exceeds its offset from the window start. This allows rows to be pre-aggregated
    by step and gap before being exploded into windows.
    """
    visitor_window = Window.partitionBy("hour", "user_pseudo_id").orderBy("step")
    gap = least(col("step") - lag("step").over(visitor_window), lit(_SLIDES_PER_WINDOW))
    sums = [F.sum(name).alias(name) for name in _ACTIVITY_COUNTS]
    counts_by_gap = (
        steps.withColumn("pause", gap)
        .groupBy(DAY_COLUMN, BUCKET, "hour", "step", "pause")
        .agg(*sums, count("user_pseudo_id").alias("visitors"))
    )
    offset = col("distance")
    first_seen_visitors = when(col("pause") > offset, col("visitors")).otherwise(0)
    return (
        counts_by_gap.withColumn(
            "distance", explode(lit(list(range(_SLIDES_PER_WINDOW))))
        )
        .withColumn("window_start", slot_start(col("step") - offset, ACTIVITY_SLIDE))
        .filter(time_slot("window_start", HOUR) == col("hour"))
        .groupBy(DAY_COLUMN, BUCKET, "window_start")
        .agg(*sums, F.sum(first_seen_visitors).alias("active_visitors"))
    )


def _extract_checkouts_and_purchases(staged: DataFrame) -> DataFrame:
    """Select checkouts and purchases, repeating a purchase for each checkout date it may match."""
    events = staged.filter(
        has_event_name("begin_checkout", "purchase") & all_not_null("user_pseudo_id")
    )
    is_purchase = has_event_name("purchase")
    lookback = when(is_purchase, CHECKOUT_TIME_LIMIT).otherwise(0)
    earliest = subtract_micros("event_timestamp", lookback)
    days = array(utc_date(earliest), utc_date("event_timestamp"))
    return events.select(
        explode(days).alias(DAY_COLUMN),
        "user_pseudo_id",
        "event_timestamp",
        is_purchase.alias("is_purchase"),
    ).distinct()


def _match_checkouts_to_purchases(events: DataFrame) -> DataFrame:
    """Match each checkout to the visitor's next purchase within the time limit, if any."""
    event_time = col("event_timestamp")
    window = SlicedWindow(
        [DAY_COLUMN, "user_pseudo_id"],
        time_slot(event_time, MINUTE),
        [event_time, "is_purchase"],
    )
    timeline = events.withColumn("bought_at", when(col("is_purchase"), event_time))
    checkouts = window.next_value(timeline, "bought_at", "next_at").filter(
        ~col("is_purchase")
    )
    is_within_limit = elapsed_micros(event_time, "next_at") <= CHECKOUT_TIME_LIMIT
    return checkouts.select(
        DAY_COLUMN,
        "user_pseudo_id",
        event_time.alias("checkout_at"),
        when(is_within_limit, col("next_at")).alias("purchased_at"),
        when(is_within_limit, "completed").otherwise("abandoned").alias("outcome"),
    )


HOURLY_REVENUE = LiveTable(
    name="hourly_revenue",
    columns=("event_name", *_PURCHASE_DEDUP_KEY),
    event_names=("purchase",),
    date_column=DAY_COLUMN,
    key=("event_timestamp", "transaction_id"),
    hour="unix_seconds(event_timestamp) div 3600",
    reduce=_deduplicate_purchases,
    merge=lambda purchases: purchases.distinct(),
    finish=_compute_hourly_subtotals,
    total=_aggregate_hourly_revenue,
)

LIVE_ACTIVITY = LiveTable(
    name="live_activity",
    columns=("event_name", "event_timestamp", "user_pseudo_id"),
    date_column=DAY_COLUMN,
    key=("user_pseudo_id", "hour"),
    hour="hour",
    reduce=_count_visitor_activity,
    merge=lambda steps: _sum_activity_counts(steps, "user_pseudo_id", "hour", "step"),
    finish=_aggregate_live_activity,
    total=lambda windows: _sum_activity_counts(windows, "window_start"),
)

CHECKOUT_OUTCOMES = LiveTable(
    name="checkout_outcomes",
    columns=("event_name", "event_timestamp", "user_pseudo_id"),
    event_names=("begin_checkout", "purchase"),
    date_column=DAY_COLUMN,
    key=("user_pseudo_id",),
    reduce=_extract_checkouts_and_purchases,
    merge=lambda events: events.distinct(),
    finish=_match_checkouts_to_purchases,
)
