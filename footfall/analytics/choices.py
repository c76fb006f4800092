"""Usage and conversion metrics for search terms and payment methods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    try_divide,
    when,
)

from footfall.functions.aggregates import any_row
from footfall.functions.dates import MINUTE, time_slot
from footfall.functions.events import has_event_name
from footfall.functions.nulls import all_not_null
from footfall.functions.parameters import get_string_parameter
from footfall.marts.sessions import VISIT_KEY
from footfall.marts.staging import flatten_events
from footfall.operators.filters import with_pushdown_barrier
from footfall.operators.joins import with_group_aggregates
from footfall.operators.ordered import SlicedWindow
from footfall.sources.scratch import materialize


def summarize_search_terms(raw_events: DataFrame) -> DataFrame:
    """Count searches, sessions and converting sessions per term, normalizing case and spacing."""
    normalized_term = trim(
        regexp_replace(lower(get_string_parameter("search_term")), r"\s+", " ")
    )
    is_purchase = has_event_name("purchase")
    session_terms = materialize(
        _select_choice_and_purchase_events(
            raw_events, "view_search_results", normalized_term, "term"
        )
        .filter(is_purchase | (col("term") != ""))
        .groupBy(*VISIT_KEY, "term")
        .agg(
            count("*").alias("searches"),
            F.min("event_timestamp").alias("chosen_at"),
            F.max(when(is_purchase, col("event_timestamp"))).alias("bought_at"),
        )
    )
    has_session = all_not_null(*VISIT_KEY)
    is_conversion = has_session & (col("last_bought_at") >= col("chosen_at"))
    return (
        with_group_aggregates(
            session_terms, VISIT_KEY, "term", last_bought_at=F.max("bought_at")
        )
        .filter(all_not_null("term"))
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            count_if(has_session).alias("sessions"),
            count_if(is_conversion).alias("converting_sessions"),
        )
    )


def summarize_payment_methods(raw_events: DataFrame) -> DataFrame:
    """Count attempts and total, converting and switched sessions per payment method.

    A purchase is attributed only to the last attempt before it. A session counts as switched if it
    later tried another method and never converted with this one. Attempts without a payment type
    are excluded from the output.
    """
    method_param = coalesce(get_string_parameter("payment_type"), lit(""))
    method = col("payment_type")
    is_purchase = has_event_name("purchase")
    steps = materialize(
        _select_choice_and_purchase_events(
            raw_events, "add_payment_info", method_param, "payment_type"
        )
        .groupBy(
            *VISIT_KEY, "event_timestamp", is_purchase.alias("is_purchase"), method
        )
        .agg(count("*").alias("attempts"))
    )
    order_by = ["event_timestamp", "is_purchase", "payment_type"]
    session_window = SlicedWindow(
        VISIT_KEY, time_slot("event_timestamp", 10 * MINUTE), order_by
    )
    session_steps = steps.filter(all_not_null(*VISIT_KEY)).withColumn(
        "step", struct(*order_by[1:])
    )
    outcomes = (
        session_window.next_value(session_steps, "step", "next")
        .groupBy(*VISIT_KEY, method)
        .agg(
            any_row(col("next.is_purchase")).alias("bought"),
            any_row(col("next.payment_type") != method).alias("moved_on"),
        )
        .groupBy(method)
        .agg(
            count("*").alias("sessions"),
            count_if("bought").alias("converting_sessions"),
            count_if(col("moved_on") & ~col("bought")).alias("switched_sessions"),
        )
    )
    attempts = (
        steps.filter(method != "")
        .groupBy(method)
        .agg(F.sum("attempts").alias("attempts"))
    )
    method_metrics = attempts.join(outcomes, "payment_type", "left").fillna(0)
    return method_metrics.withColumn(
        "completion_rate", try_divide("converting_sessions", "sessions")
    )


def _select_choice_and_purchase_events(
    raw_events: DataFrame, event_name: str, choice_expr: Column, output_col: str
) -> DataFrame:
    """Flatten `event_name` and purchase events, adding `output_col` (null for purchases)."""
    events = raw_events.filter(has_event_name(event_name, "purchase"))
    choice_col = when(has_event_name(event_name), choice_expr).alias(output_col)
    return with_pushdown_barrier(flatten_events(events, extra=[choice_col]), output_col)
