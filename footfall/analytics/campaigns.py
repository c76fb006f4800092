"""Marketing campaign performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from footfall.functions.aggregates import any_row, sum_or_zero
from footfall.functions.events import has_event_name
from footfall.functions.nulls import nulls_last
from footfall.marts.purchases import is_transaction
from footfall.marts.sessions import SESSION_KEY, filter_session_events, was_engaged

CAMPAIGN_KEY = ("traffic_source", "traffic_medium", "traffic_campaign")


def build_campaign_report(staged_events: DataFrame) -> DataFrame:
    """Return session counts by type and session revenue for each campaign.

    A session takes its source, medium and campaign together from its first event. The sessions
    mart can't be used here because it selects source and medium independently.
    """
    # Pre-aggregate by campaign so events use hash aggregation and only the partials need sorting.
    grouped_events = filter_session_events(staged_events).groupBy(
        *SESSION_KEY, *CAMPAIGN_KEY
    )
    partial_aggregates = grouped_events.agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("ga_session_number").alias("ga_session_number"),
        was_engaged().alias("is_engaged"),
        any_row(has_event_name("purchase")).alias("has_purchase"),
        F.sum(when(is_transaction(), col("revenue_usd"))).alias("revenue_usd"),
    )
    sessions = partial_aggregates.groupBy(*reversed(SESSION_KEY)).agg(
        F.min(struct("started_at", *nulls_last(*CAMPAIGN_KEY))).alias("entry"),
        *(
            F.max(name).alias(name)
            for name in ("ga_session_number", "is_engaged", "has_purchase")
        ),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    return sessions.groupBy(
        *(col("entry")[name].alias(name) for name in CAMPAIGN_KEY)
    ).agg(
        count("*").alias("sessions"),
        count_if(col("ga_session_number") == 1).alias("new_sessions"),
        count_if(col("ga_session_number") > 1).alias("returning_sessions"),
        count_if("is_engaged").alias("engaged_sessions"),
        count_if("has_purchase").alias("converting_sessions"),
        sum_or_zero("revenue_usd").alias("revenue_usd"),
    )
