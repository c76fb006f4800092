"""Markov chain attribution of conversions to traffic media, based on removal effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    try_divide,
    when,
)

from footfall.functions.dates import HOUR, time_slot
from footfall.functions.nulls import all_not_null, nulls_last
from footfall.operators.markov import compute_removal_effects
from footfall.operators.ordered import SlicedWindow
from footfall.sources.scratch import materialize

# Effects below this threshold are floating-point noise and are reported as 0.
MIN_REMOVAL_EFFECT = 1e-9

START = "start"
CONVERTED = "converted"
LOST = "lost"


def attribute_conversions(sessions: DataFrame) -> DataFrame:
    """Return the journey count, removal effect and attributed conversions for each medium.

    A journey is a visitor's sessions up to a purchase, or those after their last purchase. The
    transitions in all journeys form a Markov chain over the media. A medium's removal effect is the
    relative drop in conversion probability if every journey reaching it ended there.
    """
    identified_sessions = sessions.filter(all_not_null("user_pseudo_id"))
    order_by = ["session_start_ts", "ga_session_id"]
    touches = materialize(
        identified_sessions.select(
            "user_pseudo_id", *order_by, "event_date", "traffic_medium", "has_purchase"
        )
    )
    visitor_window = SlicedWindow(
        ["user_pseudo_id"],
        time_slot("session_start_ts", HOUR),
        [*order_by, *nulls_last("event_date")],
    )
    effects = compute_removal_effects(
        _count_transitions(touches, visitor_window), START, CONVERTED
    )
    effect = when(col("effect") < MIN_REMOVAL_EFFECT, 0.0).otherwise(col("effect"))
    medium_metrics = materialize(
        _count_journeys_per_medium(touches, visitor_window)
        .join(effects, _state() == col("state"))
        .select(
            "traffic_medium", "journeys", "conversions", effect.alias("removal_effect")
        )
    )
    scale = medium_metrics.agg(
        try_divide(F.sum("conversions"), F.sum("removal_effect"))
    ).first()[0]
    attributed = col("removal_effect") * lit(scale).cast("double")
    return medium_metrics.withColumn("attributed_conversions", attributed).drop(
        "conversions"
    )


def _state() -> Column:
    """Return a non-null state name for the medium that can't collide with a start or end state."""
    return concat_ws("=", lit("medium"), "traffic_medium")


def _count_transitions(touches: DataFrame, visitor_window: SlicedWindow) -> DataFrame:
    """Count state transitions. Sessions with no incoming transition get one from `START`."""
    transitions = visitor_window.next_value(
        touches.withColumn("source", _state()), "source", "following"
    )
    next_state = coalesce("following", lit(LOST))
    target = when(col("has_purchase"), CONVERTED).otherwise(next_state)
    counts = materialize(transitions.groupBy("source", target.alias("target")).count())
    net_outflow = when(col("end") == "source", col("count")).otherwise(-col("count"))
    start_transitions = (
        counts.unpivot("count", ["source", "target"], "end", "state")
        .groupBy(lit(START).alias("source"), col("state").alias("target"))
        .agg(F.sum(net_outflow).alias("count"))
    )
    return counts.unionByName(start_transitions.filter(col("count") > 0))


def _count_journeys_per_medium(
    touches: DataFrame, visitor_window: SlicedWindow
) -> DataFrame:
    """Count journeys (keyed by visitor and prior purchase count) and conversions per medium."""
    is_conversion = col("has_purchase").cast("long")
    with_purchase_counts = visitor_window.running_totals(
        touches, purchases=is_conversion
    )
    return with_purchase_counts.groupBy("traffic_medium").agg(
        count_distinct("user_pseudo_id", col("purchases") - is_conversion).alias(
            "journeys"
        ),
        F.sum(is_conversion).alias("conversions"),
    )
