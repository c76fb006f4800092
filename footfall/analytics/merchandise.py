"""Item performance: conversion, cart abandonment, best sellers and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from footfall.functions.aggregates import any_row, sum_or_zero
from footfall.functions.dates import week_start
from footfall.functions.events import has_real_order_id, has_event_name
from footfall.functions.nulls import all_not_null
from footfall.marts.sessions import VISIT_KEY, filter_visit_events
from footfall.operators.joins import join_null_safe, with_group_aggregates
from footfall.operators.pairs import find_cooccurring_pairs
from footfall.sources.scratch import materialize

TOP_N_ITEMS = 10


def item_events(staged_events: DataFrame, *event_names: str) -> DataFrame:
    """Explode the named events to one row per item, dropping null visitor and item ids."""
    events = staged_events.filter(
        has_event_name(*event_names) & all_not_null("user_pseudo_id")
    )
    return events.select("*", inline("items")).filter(all_not_null("item_id"))


def compute_item_conversion(staged_events: DataFrame) -> DataFrame:
    """Count view, cart and purchase sessions per item, with conversion rates among viewers."""
    events = item_events(
        filter_visit_events(staged_events), "view_item", "add_to_cart", "purchase"
    )
    actions = {"viewed": "view_item", "added": "add_to_cart", "bought": "purchase"}
    interactions = materialize(
        events.groupBy("item_id", "item_name", *VISIT_KEY).agg(
            count("*").alias("mentions"),
            *(
                any_row(has_event_name(name)).alias(action)
                for action, name in actions.items()
            ),
        )
    )
    most_frequent_names = (
        interactions.filter(all_not_null("item_name"))
        .groupBy("item_id", "item_name")
        .agg((-F.sum("mentions")).alias("rarity"))
        .groupBy("item_id")
        .agg(F.min(struct("rarity", "item_name"))["item_name"].alias("item_name"))
    )
    viewed, added, purchased = map(col, actions)
    item_metrics = (
        interactions.groupBy("item_id", *VISIT_KEY)
        .agg(*(bool_or(action).alias(action) for action in actions))
        .groupBy("item_id")
        .agg(
            count_if(viewed).alias("view_sessions"),
            count_if(added).alias("cart_sessions"),
            count_if(purchased).alias("purchase_sessions"),
            try_divide(count_if(viewed & added), count_if(viewed)).alias("cart_rate"),
            try_divide(count_if(viewed & purchased), count_if(viewed)).alias(
                "purchase_rate"
            ),
        )
    )
    return most_frequent_names.join(item_metrics, "item_id", "right")


def find_open_cart_items(staged_events: DataFrame) -> DataFrame:
    """Summarize cart additions with no subsequent purchase or removal, per visitor and item."""
    cart_item_key = ["user_pseudo_id", "item_id"]
    time = col("event_timestamp")
    is_addition = has_event_name("add_to_cart")
    cart_events = materialize(
        item_events(staged_events, "add_to_cart", "remove_from_cart", "purchase")
        .groupBy(*cart_item_key, time)
        .agg(
            F.max("price_in_usd").alias("price_in_usd"),
            any_row(~is_addition).alias("closes"),
        )
    )
    closed_at = F.max(when(col("closes"), time))
    open_items = (
        with_group_aggregates(
            cart_events, cart_item_key, "event_timestamp", closed_at=closed_at
        )
        .filter(col("closed_at").isNull() | (time > col("closed_at")))
        .groupBy(cart_item_key)
        .agg(
            F.min(time).alias("first_added_at"),
            F.max(time).alias("last_added_at"),
            count("*").alias("times_added"),
            max_by("price_in_usd", time).alias("price_in_usd"),
        )
    )
    purchases = staged_events.filter(has_event_name("purchase")).groupBy(
        "user_pseudo_id"
    )
    last_purchases = purchases.agg(F.max(time).alias("bought_at"))
    has_later_purchase = coalesce(col("bought_at") > col("last_added_at"), lit(False))
    return (
        open_items.join(last_purchases, "user_pseudo_id", "left")
        .withColumn("bought_other_since", has_later_purchase)
        .drop("bought_at")
    )


def rank_weekly_best_sellers(items: DataFrame, top_n: int = TOP_N_ITEMS) -> DataFrame:
    """Return the `top_n` item names by quantity per week and category, with quantity share."""
    group_keys = ["week_start", "item_category"]
    sales = materialize(
        items.filter(all_not_null("event_date", "item_name"))
        .groupBy(
            week_start("event_date").alias("week_start"), "item_category", "item_name"
        )
        .agg(
            sum_or_zero("quantity").alias("quantity"),
            sum_or_zero("item_revenue_in_usd").alias("item_revenue_usd"),
        )
    )
    # Compute only the rank in this window so Spark limits each partition before the shuffle.
    rank = row_number().over(
        Window.partitionBy(group_keys).orderBy(desc("quantity"), "item_name")
    )
    top_items = sales.withColumn("item_rank", rank).filter(col("item_rank") <= top_n)
    totals = sales.groupBy(group_keys).agg(F.sum("quantity").alias("shelf_quantity"))
    return join_null_safe(top_items, totals, group_keys).select(
        *group_keys,
        "item_name",
        "item_rank",
        "quantity",
        "item_revenue_usd",
        try_divide("quantity", "shelf_quantity").alias("quantity_share"),
    )


def compute_item_associations(items: DataFrame) -> DataFrame:
    """Compute support, confidence and lift in both directions for pairs in multiple orders."""
    line_items = items.filter(all_not_null("item_id") & has_real_order_id())
    pairs = find_cooccurring_pairs(
        line_items.select("transaction_id", "item_id").toDF("basket", "item")
    )
    directed_pairs = stack(
        lit(2), "item", "other", "item_baskets", "other", "item", "other_baskets"
    ).alias("item_id", "other_item_id", "baskets")
    pair_baskets = col("pair_baskets")
    total_baskets = col("all_baskets")
    expected_pair_baskets = col("item_baskets") / total_baskets * col("other_baskets")
    return pairs.select("*", directed_pairs).select(
        "item_id",
        "other_item_id",
        pair_baskets,
        (pair_baskets / total_baskets).alias("support"),
        (pair_baskets / col("baskets")).alias("confidence"),
        (pair_baskets / expected_pair_baskets).alias("lift"),
    )
