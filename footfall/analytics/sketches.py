"""Approximate aggregations that use bounded-size sketches to avoid large shuffles."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from footfall.analytics.pages import page_views
from footfall.analytics.visitors import known_visitor_events
from footfall.functions.dates import week_start
from footfall.functions.nulls import all_not_null
from footfall.marts.staging import filter_dated_events
from footfall.sources.scratch import materialize
from footfall.sources.tables import DatePartitionedTable

# 2^14 registers per day: a standard error of 0.8% in 16 KB.
VISITOR_SKETCH_BITS = 14
# 2^15 sampled ids per audience: a standard error of 0.55% of the union in at most 512 KB.
AUDIENCE_SKETCH_BITS = 15
# Approximate number of audience sketches shuffled together as one block.
SKETCHES_PER_BLOCK = 32
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keeps the count error under 0.05% of weekly views. A 0.9% threshold
# therefore returns every URL with at least 1% of views and none with under 0.8%.
PAGE_COUNTERS = 6000
FREQUENT_PAGE_SHARE = 0.009


def get_visitor_summary_table(spark: SparkSession, target: str) -> DatePartitionedTable:
    """Return the visitor summary table. A date with late data can be overwritten independently."""
    schema = StructType.fromDDL("event_date DATE, events BIGINT, visitors BINARY")
    return DatePartitionedTable(
        spark, f"{target}/visitor_summaries", schema, few_rows=True
    )


def build_daily_visitor_summaries(staged: DataFrame) -> DataFrame:
    """Compute the daily event count and HyperLogLog visitor sketch for known visitors."""
    sketch = hll_sketch_agg(_visitor_hash(), VISITOR_SKETCH_BITS)
    per_date = known_visitor_events(staged).groupBy("event_date")
    return per_date.agg(count("*").alias("events"), sketch.alias("visitors"))


def estimate_visitor_rollups(summaries: DataFrame) -> DataFrame:
    """Estimate distinct visitors per day, week, month and overall from the daily summaries."""
    period_starts = {
        "day": col("event_date"),
        "week": week_start("event_date"),
        "month": trunc("event_date", "month"),
        "all": lit(None).cast("date"),
    }
    return (
        summaries.withColumns(period_starts)
        .unpivot(["events", "visitors"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("visitors")).alias("visitors_estimate"),
        )
    )


def estimate_engagement_quantiles(
    sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 of engagement time, session size and order value per device."""

    def unpivot_metrics(mart: DataFrame, *metrics: str) -> DataFrame:
        wide_df = mart.select(
            "device_category", *(col(name).cast("double") for name in metrics)
        )
        return wide_df.unpivot("device_category", metrics, "metric", "value")

    long_df = unpivot_metrics(sessions, "max_engagement_time_msec", "total_events")
    long_df = long_df.union(unpivot_metrics(transactions, "revenue_usd")).filter(
        all_not_null("value")
    )
    summary = long_df.groupBy("metric", "device_category").agg(
        count("*").alias("value_count"),
        percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "found"
        ),
    )
    quantile_cols = {name: col("found")[index] for index, name in enumerate(QUANTILES)}
    return summary.withColumns(quantile_cols).drop("found")


def find_frequent_urls(staged: DataFrame) -> DataFrame:
    """Find full URLs with about 1% or more of weekly views, without shuffling the rare URLs."""
    views = filter_dated_events(page_views(staged))
    k = math.ceil(1 / FREQUENT_PAGE_SHARE * 1.1)
    top_k = call_function("approx_top_k", "page_location", lit(k), lit(PAGE_COUNTERS))
    weekly = views.groupBy(week_start("event_date").alias("week_start")).agg(
        count("*").alias("week_views"), top_k.alias("top")
    )
    return (
        weekly.select(
            "week_start", "week_views", inline("top").alias("page_location", "views")
        )
        .filter(col("views") >= FREQUENT_PAGE_SHARE * col("week_views"))
        .select(
            "week_start",
            "page_location",
            "week_views",
            col("views").alias("views_estimate"),
        )
    )


def estimate_audience_overlap(
    staged: DataFrame, block_sketches: int = SKETCHES_PER_BLOCK
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of traffic media.

    Each medium's audience is aggregated into one theta sketch. Sketches are grouped into blocks,
    which are self-joined and then exploded into pairs, to avoid shuffling a sketch once per pair.
    """
    sketches = materialize(
        staged.filter(all_not_null("user_pseudo_id", "traffic_medium"))
        .groupBy(col("traffic_medium").alias("medium"))
        .agg(theta_sketch_agg(_visitor_hash(), AUDIENCE_SKETCH_BITS).alias("audience"))
    )
    num_blocks = max(math.ceil(sketches.count() / block_sketches), 1)
    block_expr = pmod(F.hash("medium"), lit(num_blocks)).alias("block")
    blocks = sketches.groupBy(block_expr).agg(
        collect_list(struct("*")).alias("members")
    )
    block_id = col("block")
    max_id = lit(num_blocks - 1)
    join_keys = ["low", "high"]
    left = blocks.select(block_id, explode(sequence(block_id, max_id)), "members").toDF(
        *join_keys, "left"
    )
    right = blocks.select(
        explode(sequence(lit(0), block_id)), block_id, "members"
    ).toDF(*join_keys, "right")
    is_ordered = col("one.medium") < col("other.medium")
    pairs = (
        left.join(right, join_keys)
        .select(*join_keys, "right", explode("left").alias("one"))
        .select(*join_keys, "one", explode("right").alias("other"))
        .filter(is_ordered | (col("low") < col("high")))
        .select(
            least("one.medium", "other.medium").alias("medium_a"),
            greatest("one.medium", "other.medium").alias("medium_b"),
            col("one.audience").alias("a"),
            col("other.audience").alias("b"),
        )
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", AUDIENCE_SKETCH_BITS))
    overlap = least(union_size, theta_sketch_estimate(theta_intersection("a", "b")))
    return pairs.select(
        "medium_a",
        "medium_b",
        union_size.alias("either_estimate"),
        overlap.alias("both_estimate"),
    )


def _visitor_hash() -> Column:
    """Hash the visitor id, since sketches would otherwise skip the empty string, a valid id."""
    return xxhash64("user_pseudo_id")
