"""Net revenue and return rates. The marts count purchases only and ignore refunds.

A refund reports its amount as a total, on its line items, or both. A refund with neither a total
nor line items is treated as a full refund. Redelivered refunds are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.events import has_real_order_id, has_event_name
from footfall.functions.nulls import all_not_null
from footfall.marts.purchases import orders
from footfall.marts.staging import parse_event_dates

# Refunds within this tolerance of the order's revenue count as a full refund.
REFUND_TOLERANCE_USD = 0.005


def compute_net_revenue(staged: DataFrame) -> DataFrame:
    """Compute valid order counts, gross revenue, refunds and net revenue per order date.

    Refunds with no matching order in the export are reported separately, by refund date.
    `unpriced_refunds` counts refunds with an unknown amount, which are excluded from the sums.
    """
    is_order = all_not_null("revenue_usd")
    is_implicit_full_refund = _has_no_items_or_total()
    per_order = _deduplicate_refunds(staged).groupBy("transaction_id")
    refunds = per_order.agg(
        F.min("event_date").alias("refunded_on"),
        F.sum("amount").alias("amount"),
        bool_or(is_implicit_full_refund).alias("in_full"),
        count_if(col("amount").isNull()).alias("unpriced"),
    )
    is_full_refund = is_order & col("in_full")
    refund_amount = when(is_full_refund, col("revenue_usd")).otherwise(col("amount"))
    report_date = when(is_order, col("event_date")).otherwise(col("refunded_on"))
    return (
        orders(staged)
        .join(refunds, "transaction_id", "full")
        .groupBy(report_date.alias("event_date"))
        .agg(
            count_if(is_order).alias("orders"),
            count_if(is_order & all_not_null("in_full")).alias("refunded_orders"),
            sum_or_zero("revenue_usd").alias("gross_revenue_usd"),
            sum_or_zero(when(is_order, refund_amount)).alias("refunded_usd"),
            sum_or_zero(when(~is_order, refund_amount)).alias("unmatched_refunds_usd"),
            sum_or_zero(when(~is_full_refund, col("unpriced"))).alias(
                "unpriced_refunds"
            ),
        )
        .withColumn("net_revenue_usd", col("gross_revenue_usd") - col("refunded_usd"))
    )


def compute_return_rates(staged: DataFrame) -> DataFrame:
    """Compute units sold in valid orders, units refunded and the return rate per item.

    Refunded units are capped at the units sold in the same order. Any excess, e.g. from orders that
    predate the export, goes to `unmatched_units`. Refunds without line items return all of an
    order's units if they cover its revenue. Otherwise they are treated as a retroactive discount.
    """
    refunds = _deduplicate_refunds(staged)
    order_item_key = ["transaction_id", "item_id"]
    refund_items = refunds.select("transaction_id", inline("items")).groupBy(
        order_item_key
    )
    claimed_units = refund_items.agg(F.sum(F.abs("quantity")).alias("claimed"))
    order_items = (
        _compute_units_sold(staged)
        .join(claimed_units.filter(all_not_null("item_id")), order_item_key, "full")
        .join(_flag_full_refunds(refunds, orders(staged)), "transaction_id", "left")
        .fillna(0, ["sold", "claimed"])
    )
    matched_units = least("sold", "claimed")
    per_item = order_items.groupBy("item_id").agg(
        F.sum("sold").alias("units_sold"),
        F.sum(when(col("in_full"), col("sold")).otherwise(matched_units)).alias(
            "units_refunded"
        ),
        F.sum(col("claimed") - matched_units).alias("unmatched_units"),
    )
    return per_item.withColumn(
        "return_rate", try_divide("units_refunded", "units_sold")
    )


def _deduplicate_refunds(staged: DataFrame) -> DataFrame:
    """Deduplicate refunds and set `amount` to `total`, falling back to the sum of line items."""

    def add_item_amount(acc: Column, item: Column) -> Column:
        amount = coalesce(
            item["item_revenue_in_usd"], item["price_in_usd"] * item["quantity"]
        )
        return coalesce(acc + F.abs(amount), acc, F.abs(amount))

    items_total = aggregate("items", lit(None).cast("double"), add_item_amount)
    return (
        parse_event_dates(staged.filter(has_event_name("refund") & has_real_order_id()))
        .groupBy(
            "transaction_id",
            "event_timestamp",
            F.abs("revenue_usd").alias("total"),
            "items",
        )
        .agg(F.min("event_date").alias("event_date"))
        .withColumn("amount", coalesce("total", items_total))
    )


def _compute_units_sold(staged: DataFrame) -> DataFrame:
    """Compute units sold per order and item, taking the max across duplicate purchase events."""
    purchase_key = ["transaction_id", "event_timestamp"]
    return (
        staged.filter(has_event_name("purchase") & has_real_order_id())
        .select(*purchase_key, posexplode("items").alias("line", "item"))
        .select(*purchase_key, "line", "item.item_id", "item.quantity")
        .filter(all_not_null("item_id"))
        .distinct()
        .groupBy(*purchase_key, "item_id")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("transaction_id", "item_id")
        .agg(greatest(F.max("units"), lit(0)).alias("sold"))
    )


def _flag_full_refunds(refunds: DataFrame, valid_orders: DataFrame) -> DataFrame:
    per_order = refunds.filter(_has_no_line_items()).groupBy("transaction_id")
    refund_totals = per_order.agg(
        bool_or(_has_no_items_or_total()).alias("is_bare"),
        F.sum("total").alias("total"),
    )
    covers_revenue = (col("total") > 0) & (
        col("total") >= col("revenue_usd") - REFUND_TOLERANCE_USD
    )
    return refund_totals.join(valid_orders, "transaction_id", "left").select(
        "transaction_id", (col("is_bare") | covers_revenue).alias("in_full")
    )


def _has_no_line_items() -> Column:
    return zeroifnull(array_size("items")) == 0


def _has_no_items_or_total() -> Column:
    return _has_no_line_items() & col("total").isNull()
