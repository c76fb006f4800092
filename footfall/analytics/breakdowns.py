"""Dashboard metrics broken down by segment and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    grouping_id,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.dates import week_start
from footfall.functions.nulls import all_not_null
from footfall.operators.calendar import build_date_spine
from footfall.sources.scratch import materialize

SEGMENT_DIMENSIONS = ("week_start", "device_category", "country", "traffic_medium")
CHANGE_SEGMENT = ("device_category", "traffic_medium")

# Revenue changes within this tolerance are floating-point noise and are reported as 0.
REVENUE_EPSILON_USD = 1e-6

# Alert when daily sessions fall outside these multiples of the previous seven days' median.
LOW_TRAFFIC_RATIO = 0.5
HIGH_TRAFFIC_RATIO = 1.5


def build_segment_cube(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build a traffic and sales cube over the segment dimensions, including all subtotals.

    `rolled_up` is the grouping id: one bit per dimension, most significant first, set when the row
    aggregates over that dimension. It distinguishes subtotals from null dimension values.
    """
    week = week_start("event_date")
    traffic = _build_traffic_cube(sessions.withColumn("week_start", week))
    sales = (
        transactions.withColumn("week_start", week)
        .cube(*SEGMENT_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count_distinct(struct("event_date", "transaction_id")).alias(
                "total_purchases"
            ),
            F.sum("revenue_usd").alias("total_revenue_usd"),
        )
    )
    combined = traffic.unionByName(sales, allowMissingColumns=True)
    group_keys = ["rolled_up", *SEGMENT_DIMENSIONS]
    totals = [
        sum_or_zero(name).alias(name)
        for name in combined.columns
        if name not in group_keys
    ]
    ratios = {
        "conversion_rate": try_divide("total_purchases", "total_sessions"),
        "avg_order_value": try_divide("total_revenue_usd", "total_purchases"),
    }
    return combined.groupBy(group_keys).agg(*totals).withColumns(ratios)


def compute_daily_trends(daily_metrics: DataFrame) -> DataFrame:
    """Fill date gaps in the daily metrics, then add rolling metrics and traffic anomaly alerts."""
    metric_cols = ["total_sessions", "total_revenue_usd"]
    dated_metrics = materialize(
        daily_metrics.filter(all_not_null("event_date")).select(
            "event_date", *metric_cols
        )
    )
    series = (
        build_date_spine(dated_metrics)
        .join(dated_metrics, "event_date", "left")
        .withColumn("is_missing", col("total_sessions").isNull())
        .withColumns({metric: coalesce(metric, lit(0)) for metric in metric_cols})
    )

    # An unpartitioned window is safe because the series has only one row per date.
    date_window = Window.orderBy("event_date")
    month_window = Window.partitionBy(trunc("event_date", "month")).orderBy(
        "event_date"
    )
    day_number = row_number().over(date_window)
    sessions = col("total_sessions")
    revenue_7d_avg = avg("total_revenue_usd").over(date_window.rowsBetween(-6, 0))
    prior_7d_sessions = sort_array(
        collect_list(sessions).over(date_window.rowsBetween(-7, -1))
    )
    median = get(prior_7d_sessions, 3)
    alert = (
        when(sessions < LOW_TRAFFIC_RATIO * median, "low")
        .when(sessions > HIGH_TRAFFIC_RATIO * median, "high")
        .otherwise("none")
    )
    return series.withColumns(
        {
            "revenue_7d_avg": when(day_number >= 7, revenue_7d_avg),
            "revenue_month_to_date": F.sum("total_revenue_usd").over(month_window),
            "sessions_vs_last_week": try_divide(
                sessions, lag(sessions, 7).over(date_window)
            ),
            "alert": when(day_number > 7, alert),
        }
    )


def decompose_revenue_changes(
    sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Decompose each segment's week-over-week revenue change into additive effects.

    Effects are applied in order: traffic, conversion rate, then order value. A segment with no
    sessions or no purchases in the prior week has no baseline, so its change is `unexplained`.
    """
    group_keys = [week_start("event_date").alias("week_start"), *CHANGE_SEGMENT]
    traffic = sessions.groupBy(group_keys).agg(count("*").alias("sessions"))
    sales = transactions.groupBy(group_keys).agg(
        count_distinct("event_date", "transaction_id").alias("purchases"),
        F.sum("revenue_usd").alias("revenue"),
    )
    combined = traffic.unionByName(sales, allowMissingColumns=True)
    weekly_metrics = materialize(combined.filter(all_not_null("week_start")))
    min_week, max_week = weekly_metrics.agg(
        *(agg_fn("week_start").cast("string") for agg_fn in (F.min, F.max))
    ).first()

    def sum_previous_and_current(metric: str) -> list[Column]:
        return [sum_or_zero(when(col("age") == days, col(metric))) for days in (7, 0)]

    (s0, s1), (p0, p1), (r0, r1) = map(
        sum_previous_and_current, ("sessions", "purchases", "revenue")
    )
    has_baseline = (s0 > 0) & (p0 > 0)
    session_ratio = try_divide(s1, s0)
    purchase_ratio = try_divide(p1, p0)
    effects = {
        "revenue_change": r1 - r0,
        "traffic_effect": when(has_baseline, r0 * (session_ratio - 1)),
        "conversion_effect": when(has_baseline, r0 * (purchase_ratio - session_ratio)),
        "order_value_effect": when(has_baseline, r1 - r0 * purchase_ratio),
        "unexplained": when(~has_baseline, r1 - r0),
    }
    agg_exprs = (
        when(F.abs(v) > REVENUE_EPSILON_USD, v).otherwise(0.0).alias(n)
        for n, v in effects.items()
    )
    return (
        weekly_metrics.withColumn("age", explode(lit([0, 7])))
        .withColumn("week_start", date_add("week_start", "age"))
        .filter(
            (col("week_start") > lit(min_week)) & (col("week_start") <= lit(max_week))
        )
        .groupBy("week_start", *CHANGE_SEGMENT)
        .agg(*agg_exprs)
    )


def aggregate_visitor_segments(sessions: DataFrame) -> DataFrame:
    """Count sessions per visitor and segment, then repartition by visitor.

    Each visitor has at most one row per segment, regardless of their session count. Anonymous
    sessions don't need to be co-located, so they are salted across partitions.
    """
    anonymous_salt = when(col("user_pseudo_id").isNull(), F.hash(*SEGMENT_DIMENSIONS))
    counts = sessions.groupBy(*SEGMENT_DIMENSIONS, "user_pseudo_id").agg(
        count("*").alias("total_sessions"),
        count_if("is_bounced").alias("bounced_sessions"),
    )
    return counts.withColumn("salt", anonymous_salt).repartition(
        "user_pseudo_id", "salt"
    )


def _build_traffic_cube(sessions: DataFrame) -> DataFrame:
    """Build a cube with distinct visitor counts, shuffling visitor rows once, not per subtotal."""
    sums = [F.sum(name).alias(name) for name in ("total_sessions", "bounced_sessions")]
    grouping_ids = lit(list(range(2 ** len(SEGMENT_DIMENSIONS))))
    masked_dimensions = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(SEGMENT_DIMENSIONS))
    }
    return (
        aggregate_visitor_segments(sessions)
        .withColumn("rolled_up", explode(grouping_ids))
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *SEGMENT_DIMENSIONS, "user_pseudo_id", "salt")
        .agg(*sums)
        .groupBy("rolled_up", *SEGMENT_DIMENSIONS)
        .agg(*sums, count("user_pseudo_id").alias("visitors"))
    )
