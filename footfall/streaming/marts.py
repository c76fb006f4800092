"""Live tables for the sessions and daily metrics marts, finalized with the batch logic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import has_event_name
from footfall.functions.nulls import all_not_null
from footfall.marts.catalog import DAILY_METRICS, SESSIONS
from footfall.marts.daily import SALES_TOTALS, TRAFFIC_TOTALS, daily_metrics_from_totals
from footfall.marts.purchases import is_transaction
from footfall.marts.sessions import (
    SESSION_DIMENSIONS,
    SESSION_KEY,
    VISIT_KEY,
    merge_partial_aggregates,
    merge_parts,
    session_parts,
    session_rows,
)
from footfall.marts.staging import parse_event_dates
from footfall.streaming.buckets import BUCKET
from footfall.streaming.runner import LiveTable

# A session ID is the session's start time in epoch seconds.
_SESSION_HOUR = "ga_session_id div 3600"

_ORDER_COLUMNS = ("transaction_id", "revenue_usd", "total_item_quantity")


def _finalize_sessions(partial_aggregates: DataFrame) -> DataFrame:
    return session_rows(merge_partial_aggregates(partial_aggregates))


def _extract_daily_facts(staged: DataFrame) -> DataFrame:
    """Aggregate a batch into daily facts, with separate rows for sessions and orders."""
    is_order = col("is_order")
    flags = array(
        when(all_not_null("ga_session_id"), False), when(is_transaction(), True)
    )
    events = (
        parse_event_dates(staged)
        .withColumn("is_order", explode(flags))
        .dropna(subset="is_order")
    )
    facts = events.select(
        "event_date",
        *(when(~is_order, col(name)).alias(name) for name in VISIT_KEY),
        *(when(is_order, col(name)).alias(name) for name in _ORDER_COLUMNS),
        coalesce(has_event_name("session_start"), lit(True)).alias("is_bounced"),
        has_event_name("purchase").alias("has_purchase"),
    )
    return _merge_daily_facts(facts)


def _merge_daily_facts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*SESSION_KEY, "transaction_id").agg(
        bool_and("is_bounced").alias("is_bounced"),
        bool_or("has_purchase").alias("has_purchase"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.sum("total_item_quantity").alias("total_item_quantity"),
    )


def _compute_daily_subtotals(facts: DataFrame) -> DataFrame:
    is_session = all_not_null("ga_session_id")
    return facts.groupBy("event_date", BUCKET).agg(
        count_if(is_session).alias("total_sessions"),
        count_if(is_session & col("is_bounced")).alias("bounced_sessions"),
        count_if(is_session & col("has_purchase")).alias("converting_sessions"),
        count("transaction_id").alias("total_purchases"),
        sum_or_zero("revenue_usd").alias("total_revenue_usd"),
        sum_or_zero("total_item_quantity").alias("total_items_purchased"),
    )


def _finalize_daily_metrics(subtotals: DataFrame) -> DataFrame:
    traffic, sales = (
        subtotals.filter(col(metric_columns[0]) > 0)
        .groupBy("event_date")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        for metric_columns in (TRAFFIC_TOTALS, SALES_TOTALS)
    )
    return daily_metrics_from_totals(traffic, sales)


LIVE_SESSIONS = LiveTable(
    name=SESSIONS.name,
    columns=(
        *SESSION_KEY,
        *SESSION_DIMENSIONS,
        "event_name",
        "event_timestamp",
        "ga_session_number",
        "engagement_time_msec",
        "session_engaged",
    ),
    date_column="event_date",
    key=VISIT_KEY,
    hour=_SESSION_HOUR,
    reduce=session_parts,
    merge=merge_parts,
    finish=_finalize_sessions,
    cluster_by=SESSIONS.cluster_by,
)

LIVE_DAILY_METRICS = LiveTable(
    name=DAILY_METRICS.name,
    columns=(*SESSION_KEY, "event_name", *_ORDER_COLUMNS),
    date_column="event_date",
    key=(*VISIT_KEY, "transaction_id"),
    hour=_SESSION_HOUR,
    reduce=_extract_daily_facts,
    merge=_merge_daily_facts,
    finish=_compute_daily_subtotals,
    total=_finalize_daily_metrics,
)
