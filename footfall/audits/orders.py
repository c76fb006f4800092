"""Reconciliation of the transactions mart against the purchased-items mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from footfall.functions.nulls import all_not_null

# Amounts within half a cent of each other are treated as equal.
REVENUE_TOLERANCE_USD = 0.005

_SUM_COLUMNS = (
    "revenue_usd",
    "total_item_quantity",
    "item_revenue_usd",
    "item_quantity",
)


def reconcile(transactions: DataFrame, items: DataFrame) -> DataFrame:
    """Return both marts' totals per date and order id, with the first mismatch as `status`."""
    key_columns = ("event_date", "transaction_id")
    order_headers = transactions.select(
        *key_columns, lit(False).alias("is_line"), "revenue_usd", "total_item_quantity"
    )
    order_lines = items.select(
        *key_columns,
        lit(True).alias("is_line"),
        col("item_revenue_in_usd").alias("item_revenue_usd"),
        col("quantity").alias("item_quantity"),
    )
    combined = order_headers.unionByName(order_lines, allowMissingColumns=True)
    totals = combined.groupBy(*key_columns).agg(
        count_if(~col("is_line")).alias("transaction_rows"),
        count_if("is_line").alias("item_rows"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    revenue_diff = F.abs(col("revenue_usd") - col("item_revenue_usd"))
    status = (
        when(col("transaction_rows") == 0, "no_transaction")
        .when(col("item_rows") == 0, "no_items")
        .when(~all_not_null(*_SUM_COLUMNS), "incomplete")
        .when(col("total_item_quantity") != col("item_quantity"), "quantity_differs")
        .when(revenue_diff > REVENUE_TOLERANCE_USD, "revenue_differs")
        .otherwise("agrees")
    )
    return totals.withColumn("status", status)
