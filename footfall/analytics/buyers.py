"""RFM scoring and repeat purchase analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    floor,
    lag,
    lead,
    lit,
    log1p,
    product,
    signum,
    when,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.nulls import all_not_null
from footfall.operators.ordered import SlicedWindow
from footfall.sources.scratch import materialize

SCORE_LEVELS = 5


def compute_rfm_scores(valid_orders: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value.

    A score is the buyer's quintile, based on the share of buyers ranked strictly lower, so ties get
    the same score. Values are compared with precomputed thresholds to avoid a global sort.
    """
    cents = F.round(col("revenue_usd") * 100).try_cast("long")
    buyers = materialize(
        _filter_orders_as_of(valid_orders, as_of)
        .groupBy("user_pseudo_id")
        .agg(
            datediff(lit(as_of), F.max("event_date")).alias("recency_days"),
            count("*").alias("orders"),
            sum_or_zero(cents).alias("spend_cents"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "spend_score": col("spend_cents"),
    }
    thresholds = _compute_score_thresholds(buyers, metrics)
    scores = {
        name: sum(
            ((metric >= threshold).cast("int") for threshold in thresholds[name]),
            lit(1),
        )
        for name, metric in metrics.items()
    }
    return buyers.withColumns(scores)


def compute_second_order_curve(valid_orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by days since the first order.

    Recent buyers have had little time to reorder, so a naive rate would be biased low. This uses
    the Kaplan-Meier estimator, right-censoring buyers without a second order at `as_of`.
    """
    # Windows stay small: at most one row per date for a buyer, and one per duration for the curve.
    buyer_window = Window.partitionBy("user_pseudo_id").orderBy("event_date")
    order_date = col("event_date")
    next_order_date = lead("event_date").over(buyer_window)
    first_orders = (
        _filter_orders_as_of(valid_orders, as_of)
        .groupBy("user_pseudo_id", "event_date")
        .count()
        .withColumn(
            "second_date", when(col("count") > 1, order_date).otherwise(next_order_date)
        )
        .withColumn("is_first", lag(order_date).over(buyer_window).isNull())
        .filter("is_first")
    )
    duration_days = datediff(coalesce("second_date", lit(as_of)), order_date)
    risk_table = first_orders.groupBy(duration_days.alias("days_since_first")).agg(
        F.sum(count("*"))
        .over(Window.orderBy(duration_days.desc()))
        .alias("waiting_buyers"),
        count("second_date").alias("second_orders"),
    )
    conditional_survival = 1 - col("second_orders") / col("waiting_buyers")
    cumulative_survival = product(conditional_survival).over(
        Window.orderBy("days_since_first")
    )
    return risk_table.withColumn("repeat_share", 1 - cumulative_survival)


def _filter_orders_as_of(valid_orders: DataFrame, as_of: date) -> DataFrame:
    return valid_orders.filter(
        all_not_null("user_pseudo_id") & (col("event_date") <= as_of)
    )


def _compute_score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column]
) -> dict[str, list[int]]:
    """Return each metric's minimum value per score above 1, omitting scores no buyer reaches."""
    values = buyers.select(*(metric.alias(name) for name, metric in metrics.items()))
    histogram = (
        values.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    # Bucket on a log scale so that a few thousand buckets cover the whole integer range.
    log_bucket = floor(signum("value") * log1p(F.abs("value")) * 64)
    metric_window = SlicedWindow(["merit"], log_bucket, ["value"])
    cumulative_counts = metric_window.running_totals(histogram, no_better=col("count"))
    buyers_below = col("no_better") - col("count")
    total_buyers = buyers.count()
    threshold_exprs = [
        F.min(when(buyers_below * SCORE_LEVELS >= level * total_buyers, col("value")))
        for level in range(1, SCORE_LEVELS)
    ]
    thresholds = dict(
        cumulative_counts.groupBy("merit")
        .agg(array_compact(array(*threshold_exprs)))
        .collect()
    )
    return {name: thresholds.get(name, []) for name in metrics}
