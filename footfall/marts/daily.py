"""The daily metrics mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.marts.purchases import transactions
from footfall.marts.sessions import compute_session_flags

TRAFFIC_TOTALS = ("total_sessions", "bounced_sessions", "converting_sessions")
SALES_TOTALS = ("total_purchases", "total_revenue_usd", "total_items_purchased")


def daily_metrics(session_mart: DataFrame, transaction_mart: DataFrame) -> DataFrame:
    """Aggregate traffic, sales and derived ratios for each date that has sessions.

    A duplicate order id within a date counts as one purchase, but every row adds to revenue. A date
    without transactions has zero sales totals and a null conversion rate and order value. Sessions
    with a null date produce such a row, because a null join key matches no transaction.
    """
    traffic = session_mart.groupBy("event_date").agg(
        count("*").alias("total_sessions"),
        count_if("is_bounced").alias("bounced_sessions"),
        count_if("has_purchase").alias("converting_sessions"),
    )
    sales = transaction_mart.groupBy("event_date").agg(
        count_distinct("transaction_id").alias("total_purchases"),
        sum_or_zero("revenue_usd").alias("total_revenue_usd"),
        sum_or_zero("total_item_quantity").alias("total_items_purchased"),
    )
    return daily_metrics_from_totals(traffic, sales)


def daily_metrics_from_totals(traffic: DataFrame, sales: DataFrame) -> DataFrame:
    """Left join daily traffic totals to daily sales totals and derive the ratio metrics."""
    return traffic.join(sales, "event_date", "left").select(
        *traffic.columns,
        try_divide("bounced_sessions", "total_sessions").alias("bounce_rate"),
        *(coalesce(total, lit(0)).alias(total) for total in SALES_TOTALS),
        try_divide("total_purchases", "total_sessions").alias("conversion_rate"),
        try_divide("total_revenue_usd", "total_purchases").alias("avg_order_value"),
    )


def daily_metrics_from_events(staged: DataFrame) -> DataFrame:
    """Compute daily metrics from staged events without materializing the intermediate marts."""
    return daily_metrics(compute_session_flags(staged), transactions(staged))
