"""First-touch, last-touch and linear attribution of order revenue to marketing channels.

Joining each order to its visitor's sessions would be quadratic for a shared cookie. Instead, each
visitor's touches are numbered chronologically. An order then covers a range of touch numbers, and a
touch's credit is a running total over the ranges that have started but not yet ended.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    greatest,
    lag,
    lit,
    when,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.dates import DAY, HOUR, subtract_micros, time_slot
from footfall.functions.nulls import all_not_null, nulls_last
from footfall.operators.joins import join_skewed
from footfall.operators.ordered import SlicedWindow
from footfall.sources.scratch import materialize

WINDOW_DAYS = 30

VISITOR = "user_pseudo_id"
CHANNEL = ("traffic_source", "traffic_medium")
CREDITS = ("first_touch_revenue", "last_touch_revenue", "linear_revenue")

# Tie-break order for rows with the same timestamp, which makes both window bounds inclusive.
_WINDOW_OPENS, _TOUCH, _WINDOW_CLOSES = range(3)


def attribute_revenue_by_channel(
    sessions: DataFrame, valid_orders: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return each channel's touched order count and revenue under the three attribution models.

    An order's touches are its visitor's sessions that started within the `window_days` lookback.
    Orders without touches get a null source and medium, so every model accounts for all revenue.
    """
    if window_days < 1:
        raise ValueError("The window must be at least a day")
    valid_orders = materialize(valid_orders)
    buyers = valid_orders.select(VISITOR).distinct()
    identified_sessions = sessions.filter(all_not_null(VISITOR))
    buyer_sessions = join_skewed(
        identified_sessions, buyers, [VISITOR], "left_semi", "session_start_ts"
    )
    timeline = _build_touch_timeline(buyer_sessions, valid_orders, window_days)
    is_touch = col("kind") == _TOUCH
    touch_ranges = (
        timeline.filter(~is_touch)
        .groupBy(VISITOR, "transaction_id", "revenue_usd")
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )
    has_touches = col("first") <= col("last")
    attributed = _credit_touches(
        timeline.filter(is_touch), touch_ranges.filter(has_touches)
    )

    anonymous_orders = valid_orders.filter(~all_not_null(VISITOR)).select("revenue_usd")
    unmatched_orders = (
        touch_ranges.filter(~has_touches).select("revenue_usd").union(anonymous_orders)
    )
    unattributed = unmatched_orders.select(
        lit(1).alias("touched_orders"),
        *(col("revenue_usd").alias(name) for name in CREDITS),
    )
    return (
        attributed.unionByName(unattributed, allowMissingColumns=True)
        .groupBy(*CHANNEL)
        .agg(*(F.sum(name).alias(name) for name in ("touched_orders", *CREDITS)))
    )


def _build_touch_timeline(
    sessions: DataFrame, valid_orders: DataFrame, window_days: int
) -> DataFrame:
    """Union touches with each order's window bounds and add a running touch count as `number`."""
    touches = sessions.select(
        VISITOR,
        col("session_start_ts").alias("time"),
        lit(_TOUCH).alias("kind"),
        "ga_session_id",
        "event_date",
        *CHANNEL,
    )
    window_start = subtract_micros("purchased_at", window_days * DAY)
    bounds = create_map(
        lit(_WINDOW_OPENS), window_start, lit(_WINDOW_CLOSES), "purchased_at"
    )
    boundary_rows = valid_orders.select(
        VISITOR, "transaction_id", "revenue_usd", explode(bounds).alias("kind", "time")
    )
    timeline = touches.unionByName(boundary_rows, allowMissingColumns=True).filter(
        all_not_null(VISITOR)
    )
    timeline = materialize(timeline.withColumn("hour", time_slot("time", HOUR)))
    order_by = ["time", "kind", "ga_session_id", *nulls_last("event_date")]
    visitor_window = SlicedWindow([VISITOR], col("hour"), order_by)
    is_touch = (col("kind") == _TOUCH).cast("long")
    return materialize(visitor_window.running_totals(timeline, number=is_touch))


def _credit_touches(touches: DataFrame, touch_ranges: DataFrame) -> DataFrame:
    """Compute attributed revenue and newly touched orders per visitor, channel and hour.

    With orders numbered chronologically, a touch belongs to those after the last closed range, up
    to and including the last opened one. Every lookback window is longer than an hour, so the
    touches in one hour cover a single contiguous range of orders.
    """
    boundaries = _aggregate_range_boundaries(touch_ranges)
    metric_cols = [
        name for name in boundaries.columns if name not in (VISITOR, "number")
    ]
    enriched_touches = (
        touches.select(VISITOR, "number", "hour", *CHANNEL)
        .join(boundaries, [VISITOR, "number"], "left")
        .withColumns({name: coalesce(name, lit(0)) for name in metric_cols})
    )
    running_totals = SlicedWindow([VISITOR], col("hour"), ["number"]).running_totals(
        materialize(enriched_touches),
        opened=col("opening"),
        closed=col("closing"),
        open_shares=col("opening_shares") - col("closing_shares"),
    )
    previously_closed = col("closed") - col("closing")
    hourly_totals = (
        running_totals.filter(col("opened") > previously_closed)
        .withColumn("linear_revenue", col("open_shares") + col("closing_shares"))
        .groupBy(VISITOR, *CHANNEL, "hour")
        .agg(
            F.min(previously_closed).alias("after"),
            F.max("opened").alias("through"),
            *(F.sum(name).alias(name) for name in CREDITS),
        )
    )
    last_counted_order = lag("through").over(
        Window.partitionBy(VISITOR, *CHANNEL).orderBy("hour")
    )
    newly_touched = col("through") - greatest("after", last_counted_order)
    return hourly_totals.select(
        *CHANNEL, newly_touched.alias("touched_orders"), *CREDITS
    )


def _aggregate_range_boundaries(touch_ranges: DataFrame) -> DataFrame:
    """Aggregate the count, revenue and linear shares of ranges starting or ending at each touch."""
    revenue = col("revenue_usd")
    with_shares = touch_ranges.withColumn(
        "share", revenue / (col("last") - col("first") + 1)
    )
    boundaries = with_shares.unpivot(
        [VISITOR, "revenue_usd", "share"], ["first", "last"], "end", "number"
    )
    is_start = col("end") == "first"
    share = col("share")
    return boundaries.groupBy(VISITOR, "number").agg(
        count_if(is_start).alias("opening"),
        count_if(~is_start).alias("closing"),
        sum_or_zero(when(is_start, share)).alias("opening_shares"),
        sum_or_zero(when(~is_start, share)).alias("closing_shares"),
        sum_or_zero(when(is_start, revenue)).alias("first_touch_revenue"),
        sum_or_zero(when(~is_start, revenue)).alias("last_touch_revenue"),
    )
