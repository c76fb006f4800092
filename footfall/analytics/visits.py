"""Alternatives to the daily mart's sessionization, and automated traffic detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    pmod,
    size,
    struct,
    unix_micros,
    when,
)

from footfall.analytics.visitors import known_visitor_events
from footfall.functions.aggregates import any_row, earliest_value, sum_or_zero
from footfall.functions.dates import MINUTE, elapsed_micros, time_slot
from footfall.functions.events import has_event_name
from footfall.functions.nulls import all_not_null
from footfall.marts.sessions import VISIT_KEY, filter_visit_events
from footfall.marts.staging import parse_event_dates
from footfall.operators.joins import join_skewed
from footfall.sources.scratch import materialize

INACTIVITY_MINUTES = 30

# A visitor-day is flagged once it reaches this many events within a minute, or this many sessions.
BURST_EVENT_THRESHOLD = 30
SESSION_COUNT_THRESHOLD = 20

_VISITOR_DAY_KEY = ["event_date", "user_pseudo_id"]


def build_cross_date_sessions(staged: DataFrame) -> DataFrame:
    """Build one row per visitor and session id, even if the session spans multiple dates."""
    events = parse_event_dates(filter_visit_events(staged))
    return events.groupBy(*VISIT_KEY).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        size(collect_set("event_date")).cast("long").alias("dates"),
        F.count("*").alias("total_events"),
        count_if(has_event_name("page_view")).alias("page_views"),
        sum_or_zero("engagement_time_msec").alias("engagement_msec"),
        earliest_value("page_location").alias("landing_location"),
        earliest_value("traffic_source").alias("entry_source"),
        (~any_row(~has_event_name("session_start"))).alias("is_bounced"),
        any_row(has_event_name("purchase")).alias("has_purchase"),
    )


def sessions_by_inactivity(
    staged: DataFrame, gap_minutes: int = INACTIVITY_MINUTES
) -> DataFrame:
    """Sessionize each visitor's events on gaps longer than `gap_minutes`, ignoring session ids.

    A time slot `gap_minutes` wide cannot contain a longer gap. Events are therefore pre-aggregated
    into such slots, and only the slots (at most a few dozen per visitor-day) are sorted.
    """
    max_gap = gap_minutes * MINUTE
    slot_key = ["user_pseudo_id", "slot"]
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    slot_aggregates = materialize(
        staged.filter(all_not_null("user_pseudo_id"))
        .groupBy(
            "user_pseudo_id",
            time_slot("event_timestamp", max_gap).alias("slot"),
            "ga_session_id",
        )
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("events"),
        )
    )

    slot_window = Window.partitionBy("user_pseudo_id").orderBy("slot")
    gap = elapsed_micros(lag("ended_at").over(slot_window), "started_at")
    sessionized_slots = (
        slot_aggregates.groupBy(slot_key)
        .agg(*time_bounds)
        .withColumn("starts_session", coalesce(gap > max_gap, lit(True)))
        .select(
            *slot_key,
            count_if("starts_session").over(slot_window).alias("session_index"),
        )
    )

    untagged_count = when(col("ga_session_id").isNull(), col("events"))
    return (
        slot_aggregates.join(sessionized_slots, slot_key)
        .groupBy("user_pseudo_id", "session_index")
        .agg(
            *time_bounds,
            F.sum("events").alias("events"),
            sum_or_zero(untagged_count).alias("untagged_events"),
            count_distinct("ga_session_id").alias("tagged_sessions"),
        )
    )


def automated_visitor_days(
    staged: DataFrame,
    burst_threshold: int = BURST_EVENT_THRESHOLD,
    session_threshold: int = SESSION_COUNT_THRESHOLD,
) -> DataFrame:
    """Find visitor-days that look like a crawler (`burst`) or a shared cookie (`many_sessions`)."""
    events = known_visitor_events(staged)
    totals = events.groupBy(_VISITOR_DAY_KEY).agg(
        F.count("*").alias("events"), count_distinct("ga_session_id").alias("sessions")
    )
    is_burst = col("peak_events") >= burst_threshold
    is_shared_cookie = col("sessions") >= session_threshold
    reason = (
        when(is_burst & is_shared_cookie, "both")
        .when(is_burst, "burst")
        .when(is_shared_cookie, "many_sessions")
    )
    # A day with fewer events than the threshold has no burst, so filter first to cut window work.
    candidates = materialize(
        totals.filter((col("events") >= burst_threshold) | is_shared_cookie)
    )
    keys = candidates.select(_VISITOR_DAY_KEY)
    peak_rates = _compute_peak_event_rate(
        join_skewed(events, keys, _VISITOR_DAY_KEY, "left_semi", "event_timestamp")
    )
    visitor_days = candidates.join(peak_rates, _VISITOR_DAY_KEY)
    return visitor_days.filter(is_burst | is_shared_cookie).withColumn("reason", reason)


def _compute_peak_event_rate(events: DataFrame) -> DataFrame:
    """Compute the maximum event count in any 60-second sliding window per visitor-day.

    An event enters the window in its own clock minute and leaves at the same offset in the next.
    Each minute can therefore be processed independently, with a running sum that starts from the
    number of events leaving during that minute.
    """
    timestamp_counts = events.groupBy(*_VISITOR_DAY_KEY, "event_timestamp").count()
    minute = time_slot("event_timestamp", MINUTE)
    count = col("count")
    zero = lit(0)
    deltas = array(
        struct(minute.alias("minute"), count.alias("entering"), zero.alias("leaving")),
        struct(
            (minute + 1).alias("minute"), zero.alias("entering"), count.alias("leaving")
        ),
    )
    offset = pmod(unix_micros("event_timestamp"), lit(MINUTE))
    delta_rows = timestamp_counts.select(
        *_VISITOR_DAY_KEY, offset.alias("offset"), inline(deltas)
    )

    running_window = Window.partitionBy("minute", *_VISITOR_DAY_KEY).orderBy("offset")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    net_change = col("entering") - col("leaving")
    events_in_window = F.sum("leaving").over(full_window) + F.sum(net_change).over(
        running_window
    )
    window_counts = delta_rows.withColumn("in_span", events_in_window)
    return window_counts.groupBy(_VISITOR_DAY_KEY).agg(
        F.max("in_span").alias("peak_events")
    )
