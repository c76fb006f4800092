"""The ten dashboard reports, each computed from one mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc_nulls_last, try_divide

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import FUNNEL_STEPS, step_order
from footfall.marts.sessions import STEP_COLUMNS

TOP_ITEMS = 10


def total_revenue(daily: DataFrame) -> DataFrame:
    """Return total revenue across all dates, rounded to two decimals."""
    return daily.agg(F.round(F.sum("total_revenue_usd"), 2).alias("total_revenue_usd"))


def items_purchased(daily: DataFrame) -> DataFrame:
    """Return the number of items purchased, based on transaction-level totals."""
    return daily.agg(F.sum("total_items_purchased").alias("total_items_purchased"))


def conversion_rate(daily: DataFrame) -> DataFrame:
    """Return total purchases as a percentage of total sessions, weighting dates by traffic."""
    rate = _ratio_of_sums("total_purchases", "total_sessions")
    return daily.agg(_percent(rate).alias("conversion_rate_pct"))


def avg_order_value(daily: DataFrame) -> DataFrame:
    """Return revenue per purchase across all dates, rounded to two decimals."""
    value = _ratio_of_sums("total_revenue_usd", "total_purchases")
    return daily.agg(F.round(value, 2).alias("avg_order_value_usd"))


def bounced_sessions(daily: DataFrame) -> DataFrame:
    """Return the total number of bounced sessions."""
    return daily.agg(F.sum("bounced_sessions").alias("total_bounced_sessions"))


def top_items(items: DataFrame) -> DataFrame:
    """Return the top ten item names by quantity sold, breaking ties by name ascending."""
    named_items = items.filter(col("item_name").isNotNull())
    item_totals = named_items.groupBy("item_name").agg(
        F.sum("quantity").alias("total_quantity_purchased"),
        F.sum("item_revenue_in_usd").alias("total_item_revenue_usd"),
        count_distinct("transaction_id").alias("purchase_count"),
    )
    ranked = item_totals.orderBy(
        desc_nulls_last("total_quantity_purchased"), "item_name"
    )
    return ranked.limit(TOP_ITEMS)


def purchase_funnel(funnel: DataFrame) -> DataFrame:
    """Count sessions per funnel step, from session-level flags or pre-aggregated counts."""
    sums = (sum_or_zero(col(column).cast("long")) for column in STEP_COLUMNS)
    counts = funnel.agg(*sums).toDF(*FUNNEL_STEPS)
    steps = counts.unpivot([], list(FUNNEL_STEPS), "funnel_step", "sessions")
    order_col = step_order(col("funnel_step")).alias("step_order")
    return steps.select("funnel_step", order_col, "sessions").orderBy("step_order")


def revenue_by_date(daily: DataFrame) -> DataFrame:
    """Return revenue, purchases and average order value per date."""
    return _time_series(
        daily, "total_revenue_usd", "total_purchases", "avg_order_value"
    )


def visits_by_date(daily: DataFrame) -> DataFrame:
    """Return visits and bounced visits per date."""
    return _time_series(
        daily, col("total_sessions").alias("total_visits"), "bounced_sessions"
    )


def conversion_by_date(daily: DataFrame) -> DataFrame:
    """Return the conversion rate per date as a percentage; null on dates without transactions."""
    return _time_series(
        daily, _percent(col("conversion_rate")).alias("conversion_rate_pct")
    )


def _ratio_of_sums(numerator: str, denominator: str) -> Column:
    return try_divide(F.sum(numerator), F.sum(denominator))


def _percent(ratio: Column) -> Column:
    return F.round(ratio * 100, 2)


def _time_series(daily: DataFrame, *measures: Column | str) -> DataFrame:
    return daily.select("event_date", *measures).orderBy("event_date")
