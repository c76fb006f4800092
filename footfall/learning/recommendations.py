"""Per-visitor item recommendations.

Most visitors interact with only a few items: too sparse for matrix factorisation, but enough to
estimate category preferences. A visitor is modelled as choosing a category by preference, then an
item within it by popularity. Preferences are the visitor's history smoothed towards the global
category distribution, with a strength estimated from visitors' category loyalty.

Visitors are never scored against the full catalogue. Their best unseen items must rank near the top
either in one of their categories or globally, so only those ranks are retrieved as candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    every,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
)

from footfall.analytics.merchandise import item_events
from footfall.operators.joins import lookup_side, with_group_aggregates
from footfall.operators.ordered import SlicedWindow
from footfall.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
# Bounds on the smoothing strength, as a pseudo-count of items in a visitor's history.
MIN_SMOOTHING = 0.1
MAX_SMOOTHING = 1000.0

VISITOR = "user_pseudo_id"
# `shelf` names a ranked candidate pool. Per-category pool names never collide with this one.
_GLOBAL_POOL = "shop"
# Popularity ties can span most of the catalogue, so they are ranked in this many hash buckets.
_NUM_BUCKETS = 64


def extract_interactions(staged: DataFrame) -> DataFrame:
    """Return the item views, cart adds and purchases of known visitors."""
    return item_events(staged, "view_item", "add_to_cart", "purchase")


def recommend_items(staged: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each visitor's top unseen items; `score` is the probability of choosing the item."""
    interactions = materialize(
        extract_interactions(staged)
        .groupBy(VISITOR, "item_id")
        .agg(F.max("item_category").alias("kind"))
    )
    items = materialize(_build_item_catalogue(interactions))
    preferences = materialize(
        interactions.join(lookup_side(items), "item_id")
        .groupBy(VISITOR, "shelf")
        .agg(count("*").alias("met"), F.max("shelf_share").alias("shelf_share"))
        .withColumn("met_in_all", F.sum("met").over(Window.partitionBy(VISITOR)))
    )

    candidate_ranks = explode(sequence(lit(1), col("met") + top_k)).alias("place")
    candidates = (
        _compute_pool_weights(preferences, _estimate_smoothing(preferences, items))
        .select(VISITOR, "shelf", "weight", candidate_ranks)
        .join(lookup_side(_rank_candidate_pools(items)), ["shelf", "place"])
        .select(VISITOR, "item_id", (col("weight") * col("share")).alias("score"))
    )
    # Union in already seen items with a null score, which excludes them from the result.
    unseen_items = (
        candidates.unionByName(
            interactions.select(VISITOR, "item_id"), allowMissingColumns=True
        )
        .repartition(VISITOR)
        .groupBy(VISITOR, "item_id")
        .agg(
            F.max("score").alias("score"),
            every(col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    rank = row_number().over(
        Window.partitionBy(VISITOR).orderBy(desc("score"), "item_id")
    )
    ranked = unseen_items.select(VISITOR, rank.alias("item_rank"), "item_id", "score")
    return ranked.filter(col("item_rank") <= top_k)


def _build_item_catalogue(interactions: DataFrame) -> DataFrame:
    """Return each item's modal category pool, with the item's and pool's interaction shares."""
    modal_category = F.max(struct("count", "kind"))["kind"]
    per_item = interactions.groupBy("item_id", "kind").count().groupBy("item_id")
    items = per_item.agg(
        concat_ws("=", lit("category"), modal_category).alias("shelf"),
        F.sum("count").alias("visitors"),
        try_divide(F.sum("count"), lit(interactions.count())).alias("share"),
    )
    return with_group_aggregates(
        materialize(items), ["shelf"], "item_id", shelf_share=F.sum("share")
    )


def _rank_candidate_pools(items: DataFrame) -> DataFrame:
    """Return each item's popularity rank (`place`) in its category pool and in the global pool."""
    pool_items = items.withColumn("shelf", explode(array("shelf", lit(_GLOBAL_POOL))))
    bucket = pmod(F.hash("item_id"), lit(_NUM_BUCKETS)) - col("visitors") * _NUM_BUCKETS
    by_popularity = SlicedWindow(["shelf"], bucket, [bucket, "item_id"])
    ranked = by_popularity.running_totals(pool_items, place=lit(1))
    return ranked.select("shelf", "place", "item_id", "share")


def _compute_pool_weights(preferences: DataFrame, smoothing: float) -> DataFrame:
    """Return the item-share multiplier and the number of seen items per visitor and pool."""
    smoothed_total = col("met_in_all") + smoothing
    category_weight = (col("met") / col("shelf_share") + smoothing) / smoothed_total
    category_pools = preferences.select(
        VISITOR, "shelf", "met", category_weight.alias("weight")
    )
    visitors = preferences.select(VISITOR, "met_in_all").distinct()
    global_pool = visitors.select(
        VISITOR, lit(_GLOBAL_POOL), "met_in_all", smoothing / smoothed_total
    )
    return category_pools.union(global_pool)


def _estimate_smoothing(preferences: DataFrame, items: DataFrame) -> float:
    """Fit the smoothing strength to the rate at which two of a visitor's items share a category.

    With strength s the modelled rate is (1 + s * q) / (1 + s), where q is that of two random items.
    """
    seen, total = col("met"), col("met_in_all")
    same_category = F.sum(seen / total * (seen - 1) / (total - 1))
    observed_rate = (
        preferences.filter(total > 1)
        .agg(same_category / F.sum(seen / total))
        .first()[0]
    )
    base_rate = items.agg(F.sum(col("share") * col("shelf_share"))).first()[0]
    if observed_rate is None or observed_rate <= base_rate:
        return MAX_SMOOTHING
    return min(
        max((1 - observed_rate) / (observed_rate - base_rate), MIN_SMOOTHING),
        MAX_SMOOTHING,
    )
