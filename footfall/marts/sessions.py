"""The sessions and funnel marts, both projected from one aggregation.

The date is part of the session key, so a session that crosses midnight has two rows. This lets
each date partition be rebuilt from its own events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    when,
)

from footfall.functions.aggregates import any_row
from footfall.functions.events import FUNNEL_STEPS, STANDARD_EVENT_NAMES, has_event_name
from footfall.functions.name_sets import (
    count_standard_names,
    holds,
    contains_only,
    collect_name_set,
)
from footfall.functions.nulls import all_not_null
from footfall.marts.staging import parse_event_dates
from footfall.operators.filters import filter_not_null

SESSION_KEY = ("event_date", "user_pseudo_id", "ga_session_id")
# Identifies a session across dates; only valid when both columns are non-null.
VISIT_KEY = ("user_pseudo_id", "ga_session_id")
SESSION_DIMENSIONS = ("country", "device_category", "traffic_source", "traffic_medium")
STEP_COLUMNS = tuple(f"step_{step}" for step in FUNNEL_STEPS)


def sessions(
    staged: DataFrame,
    strict: bool = False,
    dimensions: Sequence[str] = SESSION_DIMENSIONS,
) -> DataFrame:
    """Aggregate event counts, engagement, dimensions and outcome per date, visitor and session.

    A session is a bounce if it has only session_start events. If a dimension changes within the
    session, its maximum value is used. Only the requested dimensions are read.
    """
    return session_rows(session_rollup(staged, strict, dimensions))


def funnel(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Flag the funnel steps each session reached on each date, regardless of order."""
    return funnel_rows(
        compute_session_flags(staged.filter(has_event_name(*FUNNEL_STEPS)), strict)
    )


def compute_session_flags(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Derive each session's bounce, purchase and funnel step flags from its event names."""
    name_sets = (
        filter_session_events(staged, strict)
        .groupBy(*SESSION_KEY)
        .agg(collect_name_set().alias("names"))
    )
    return name_sets.select(*SESSION_KEY, *_flags(col("names")))


def session_rollup(
    staged: DataFrame,
    strict: bool = False,
    dimensions: Sequence[str] = SESSION_DIMENSIONS,
) -> DataFrame:
    """Return one row per session with the columns of both marts, to build them in one pass."""
    return merge_partial_aggregates(session_parts(staged, strict, dimensions))


def session_rows(rollup: DataFrame) -> DataFrame:
    """Project the rollup to the sessions mart's schema."""
    return rollup.drop(*STEP_COLUMNS)


def funnel_rows(rollup: DataFrame) -> DataFrame:
    """Project the rollup to the funnel mart's schema, keeping sessions that reached any step."""
    return rollup.filter(greatest(*STEP_COLUMNS)).select(*SESSION_KEY, *STEP_COLUMNS)


def filter_session_events(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Return the staged events that have a session id, with their dates parsed."""
    return parse_event_dates(filter_not_null(staged, "ga_session_id"), strict)


def filter_visit_events(staged: DataFrame) -> DataFrame:
    """Return the staged events that have both a visitor id and a session id."""
    return filter_not_null(
        staged.filter(all_not_null("user_pseudo_id")), "ga_session_id"
    )


def was_engaged() -> Column:
    """Return an aggregate that is true if any event in the group marks its session as engaged."""
    return any_row(col("session_engaged") == "1")


def session_parts(
    staged: DataFrame,
    strict: bool = False,
    dimensions: Sequence[str] = SESSION_DIMENSIONS,
) -> DataFrame:
    """Pre-aggregate events by session and dimensions, usually giving one row per session.

    Aggregating strings would make Spark sort all events. Grouping by them allows hash aggregation,
    so only the partial aggregates are sorted. Non-standard event names don't fit the `names` set
    and are counted through extra rows, one per `unusual_name`, with null dimensions and no events.
    """
    null_name = lit(None).cast("string")
    name_keys = when(
        ~has_event_name(*STANDARD_EVENT_NAMES), array(null_name, "event_name")
    )
    is_event = col("unusual_name").isNull()
    dimension_cols = [when(is_event, col(name)).alias(name) for name in dimensions]
    return (
        filter_session_events(staged, strict)
        .withColumn("unusual_name", explode_outer(name_keys))
        .groupBy(*SESSION_KEY, *dimension_cols, "unusual_name")
        .agg(
            count_if(is_event).alias("events"),
            collect_name_set().alias("names"),
            was_engaged().alias("engaged"),
            F.min("event_timestamp").alias("started_at"),
            F.max("ga_session_number").alias("ga_session_number"),
            F.max("engagement_time_msec").alias("engagement_time_msec"),
        )
    )


def merge_parts(partials: DataFrame) -> DataFrame:
    """Combine partial aggregates from several batches, as if computed from a single batch."""
    return partials.groupBy(*SESSION_KEY, *SESSION_DIMENSIONS, "unusual_name").agg(
        F.sum("events").alias("events"),
        bit_or("names").alias("names"),
        bool_or("engaged").alias("engaged"),
        F.min("started_at").alias("started_at"),
        F.max("ga_session_number").alias("ga_session_number"),
        F.max("engagement_time_msec").alias("engagement_time_msec"),
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into the final rollup, one row per session."""
    names = bit_or("names")
    # Spark sorts by the grouping columns, which is fastest with the highest-cardinality one first.
    rollup = partials.groupBy(*reversed(SESSION_KEY)).agg(
        F.max("ga_session_number").alias("ga_session_number"),
        (count_standard_names(names) + count("unusual_name")).alias(
            "unique_event_types"
        ),
        F.sum("events").alias("total_events"),
        F.max("engagement_time_msec").alias("max_engagement_time_msec"),
        bool_or("engaged").cast("int").alias("is_engaged"),
        *(
            F.max(name).alias(name)
            for name in partials.columns
            if name in SESSION_DIMENSIONS
        ),
        F.min("started_at").alias("session_start_ts"),
        *_flags(names),
    )
    return rollup.select(*SESSION_KEY, *rollup.columns[len(SESSION_KEY) :])


def _flags(names: Column) -> list[Column]:
    return [
        contains_only(names, "session_start").alias("is_bounced"),
        holds(names, "purchase").alias("has_purchase"),
        *(
            holds(names, step).alias(column)
            for step, column in zip(FUNNEL_STEPS, STEP_COLUMNS)
        ),
    ]
