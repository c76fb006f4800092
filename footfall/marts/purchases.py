"""The transactions and purchased-items marts, and order deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, struct

from footfall.functions.events import has_real_order_id, has_event_name
from footfall.functions.nulls import all_not_null, nulls_last
from footfall.marts.sessions import SESSION_DIMENSIONS
from footfall.marts.staging import parse_event_dates

PURCHASE_COLUMNS = ("event_date", "transaction_id", "user_pseudo_id", "ga_session_id")
TRANSACTION_COLUMNS = (
    *PURCHASE_COLUMNS,
    "revenue_usd",
    "total_item_quantity",
    *SESSION_DIMENSIONS,
)


def is_transaction() -> Column:
    """Return a predicate for staged events that belong in the transactions mart."""
    return has_event_name("purchase") & all_not_null("transaction_id", "revenue_usd")


def purchase_events(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Return the purchase events that have an order id, with the columns for both marts."""
    purchases = staged.filter(
        has_event_name("purchase") & all_not_null("transaction_id")
    )
    return parse_event_dates(purchases, strict).select(*TRANSACTION_COLUMNS, "items")


def transaction_rows(purchases: DataFrame) -> DataFrame:
    """Project purchase events with non-null revenue to the transactions mart's schema."""
    return purchases.filter(all_not_null("revenue_usd")).select(*TRANSACTION_COLUMNS)


def item_rows(purchases: DataFrame) -> DataFrame:
    """Explode purchase events into line items for the purchased-items mart."""
    return purchases.select(*PURCHASE_COLUMNS, inline("items"))


def transactions(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per purchase event with an order id and revenue, keeping duplicates."""
    return transaction_rows(purchase_events(staged, strict))


def purchased_items(staged: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per line item of each purchase with an order id, even if revenue is null."""
    return item_rows(purchase_events(staged, strict))


def orders(staged: DataFrame) -> DataFrame:
    """Deduplicate purchase events to one row per valid order id, keeping the earliest event.

    Redelivered events and reloaded receipt pages create duplicates, even days later. `copies` and
    `reported_revenue_usd` show how much they inflate the transactions mart. Timestamp ties are
    broken by highest revenue, then by visitor and date.
    """
    purchases = parse_event_dates(staged.filter(is_transaction() & has_real_order_id()))
    sort_key = struct(
        "event_timestamp",
        (-col("revenue_usd")).alias("revenue_descending"),
        *nulls_last("user_pseudo_id", "event_date"),
        "revenue_usd",
    )
    per_order = purchases.groupBy("transaction_id").agg(
        F.min(sort_key).alias("first"),
        count("*").alias("copies"),
        F.sum("revenue_usd").alias("reported_revenue_usd"),
    )
    return per_order.select(
        "transaction_id",
        "first.event_date",
        col("first.event_timestamp").alias("purchased_at"),
        "first.user_pseudo_id",
        "first.revenue_usd",
        "copies",
        "reported_revenue_usd",
    )
