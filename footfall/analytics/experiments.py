"""A/B test analysis based on the variant recorded in an event parameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from footfall.functions.events import has_event_name
from footfall.functions.nulls import all_not_null
from footfall.functions.parameters import get_string_parameter
from footfall.marts.staging import flatten_events
from footfall.operators.filters import with_pushdown_barrier

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.959964


def compute_variant_results(
    raw_events: DataFrame, variant_param: str = "experiment"
) -> DataFrame:
    """Return visitors, buyers and conversion rate with a 95% confidence interval per variant.

    Visitors are assigned to the variant of their first exposure to avoid self-selection bias.
    `crossovers` counts those also exposed to another variant; a high count means faulty assignment.
    """
    identified_events = raw_events.filter(all_not_null("user_pseudo_id"))
    events = flatten_events(
        identified_events, extra=[get_string_parameter(variant_param).alias("variant")]
    )
    is_exposure = all_not_null("variant")
    is_purchase = has_event_name("purchase")
    visitors = (
        with_pushdown_barrier(events, "variant")
        .filter(is_exposure | is_purchase)
        .groupBy("user_pseudo_id")
        .agg(
            F.min(when(is_exposure, struct("event_timestamp", "variant"))).alias(
                "first"
            ),
            (F.min("variant") != F.max("variant")).alias("crossed_over"),
            F.max(when(is_purchase, col("event_timestamp"))).alias("bought_at"),
        )
    )
    variants = (
        visitors.filter(all_not_null("first"))
        .groupBy("first.variant")
        .agg(
            count("*").alias("visitors"),
            count_if("crossed_over").alias("crossovers"),
            count_if(col("bought_at") >= col("first.event_timestamp")).alias("buyers"),
        )
    )
    return variants.withColumns(
        _rate_with_wilson_interval(col("buyers"), col("visitors"))
    )


def _rate_with_wilson_interval(successes: Column, trials: Column) -> dict[str, Column]:
    """Return the rate and its Wilson score interval, which is reliable near 0 and at small n."""
    rate = successes / trials
    midpoint = (successes + Z_95**2 / 2) / (trials + Z_95**2)
    margin = Z_95 * sqrt(successes * (1 - rate) + Z_95**2 / 4) / (trials + Z_95**2)
    return {
        "conversion_rate": rate,
        "rate_low": greatest(midpoint - margin, lit(0)),
        "rate_high": least(midpoint + margin, lit(1)),
    }
