"""Exact co-occurrence counts for item pairs that appear in multiple baskets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    when,
)

from footfall.functions.aggregates import any_row
from footfall.operators.joins import lookup_side
from footfall.operators.partitions import repartition_for_compute
from footfall.sources.scratch import materialize

# Baskets are split into blocks of about this many items, and a task pairs two blocks at a time.
BLOCK_ITEMS = 256


def find_cooccurring_pairs(
    line_items_df: DataFrame, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs `item` < `other` that co-occur in at least two baskets.

    `line_items_df` has non-null `basket` and `item` columns and may contain duplicates. Each result
    row has the number of baskets containing both items (`pair_baskets`), the number containing each
    item (`item_baskets`, `other_baskets`) and the total basket count (`all_baskets`).

    Pair generation is pruned without capping basket size. Items found in only one basket are
    dropped. Every qualifying pair also occurs outside the largest basket, so that basket is only
    looked up, never exploded. Identical baskets are exploded once. Pairs are aggregated map-side,
    so only their counts are shuffled.
    """
    basket_items_df = materialize(line_items_df.select("basket", "item").distinct())
    sizes_df = basket_items_df.groupBy("basket").agg(count("*").alias("size"))
    num_baskets, largest_basket = sizes_df.agg(
        count("*"), max_by("basket", "size")
    ).first()
    is_largest = col("basket") == lit(largest_basket)
    item_stats_df = lookup_side(
        basket_items_df.groupBy("item")
        .agg(
            count("*").alias("item_baskets"),
            any_row(is_largest).alias("item_in_largest"),
        )
        .filter(col("item_baskets") > 1)
    )
    other_stats_df = item_stats_df.toDF("other", "other_baskets", "other_in_largest")

    candidates_df = basket_items_df.filter(~is_largest).join(
        item_stats_df, "item", "left_semi"
    )
    pair_counts_df = _count_pairs(
        _build_tiles(
            candidates_df, sizes_df.filter(col("size") > block_size), block_size
        )
    )
    both_in_largest = col("item_in_largest") & col("other_in_largest")
    return (
        pair_counts_df.join(item_stats_df, "item")
        .join(other_stats_df, "other")
        .withColumn("pair_baskets", col("count") + both_in_largest.cast("long"))
        .filter(col("pair_baskets") > 1)
        .select("item", "other", "pair_baskets", "item_baskets", "other_baskets")
        .withColumn("all_baskets", lit(num_baskets).cast("long"))
    )


def _build_tiles(
    basket_items_df: DataFrame, large_baskets_df: DataFrame, block_size: int
) -> DataFrame:
    """Split baskets into tiles, each pairing `items` from one block with `partners` from another.

    A tile with null `partners` represents the pairs within one block. Most baskets produce a single
    tile of this kind.
    """
    num_blocks = coalesce(ceil(col("size") / block_size), lit(1))
    item_blocks_df = basket_items_df.join(
        lookup_side(large_baskets_df), "basket", "left"
    ).select(
        "basket",
        "item",
        pmod(F.hash("item"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    block, partner = col("block"), col("partner")

    def collect_items_if(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("item"))))

    by_tile = item_blocks_df.groupBy(
        "basket", least(block, partner), greatest(block, partner)
    )
    tiles_df = by_tile.agg(
        collect_items_if(block <= partner).alias("items"),
        when(bool_or(block != partner), collect_items_if(block > partner)).alias(
            "partners"
        ),
    )
    return tiles_df.filter(col("partners").isNotNull() | (size("items") > 1))


def _count_pairs(tiles_df: DataFrame) -> DataFrame:
    """Count pairs by exploding each distinct tile once, weighted by its basket count."""
    distinct_tiles_df = repartition_for_compute(
        tiles_df.groupBy("items", "partners").count(), "items", "partners"
    )
    pairs_df = (
        distinct_tiles_df.withColumn("a", explode("items"))
        .withColumn("b", explode(coalesce("partners", "items")))
        .filter(col("partners").isNotNull() | (col("a") < col("b")))
    )
    pair_keys = [least("a", "b").alias("item"), greatest("a", "b").alias("other")]
    return pairs_df.groupBy(pair_keys).agg(F.sum("count").alias("count"))
