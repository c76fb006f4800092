"""Named analytics queries over the event export in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.analytics import (
    attribution,
    breakdowns,
    buyers,
    campaigns,
    choices,
    experiments,
    funnels,
    identities,
    journeys,
    lists,
    merchandise,
    pages,
    refunds,
    sequences,
    sketches,
    visits,
)
from footfall.marts.daily import daily_metrics_from_events
from footfall.marts.purchases import orders, purchased_items, transactions
from footfall.marts.sessions import sessions
from footfall.marts.staging import read_staged
from footfall.sources.inputs import DEFAULT_AS_OF, read_input
from footfall.sources.parquet import overwrite_table
from footfall.sources.scratch import new_scratch_dir


def sessions_across_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sessions that the mart splits at midnight, with landing page and entry source."""
    return visits.build_cross_date_sessions(read_staged(spark, data_dir))


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize with a 30-minute inactivity timeout, including events with no valid session id."""
    return visits.sessions_by_inactivity(read_staged(spark, data_dir))


def automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the visitor-days that look like crawlers or shared cookies."""
    return visits.automated_visitor_days(read_staged(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard metrics by week, device, country and medium, with subtotals."""
    staged = read_staged(spark, data_dir)
    session_mart = sessions(
        staged, dimensions=["device_category", "country", "traffic_medium"]
    )
    return breakdowns.build_segment_cube(session_mart, transactions(staged))


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose weekly revenue change per device and medium into visit, rate and value effects."""
    staged = read_staged(spark, data_dir)
    session_mart = sessions(staged, dimensions=breakdowns.CHANGE_SEGMENT)
    return breakdowns.decompose_revenue_changes(session_mart, transactions(staged))


def daily_metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily time series with rolling metrics and a traffic anomaly flag."""
    return breakdowns.compute_daily_trends(
        daily_metrics_from_events(read_staged(spark, data_dir))
    )


def funnel_dropoff_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session drop-off at each funnel step by device category."""
    return funnels.compute_dropoff_by_device(read_staged(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that complete the funnel steps in order and measure the time taken."""
    return funnels.funnel_in_order(read_staged(spark, data_dir))


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event sequences that occur in at least 5% of sessions."""
    return sequences.frequent_sequences(read_staged(spark, data_dir))


def page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, visitors, entrances, exits and landing conversions per page."""
    return pages.build_page_report(read_staged(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return pages.count_page_transitions(read_staged(spark, data_dir))


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site search terms and how often a purchase follows each."""
    return choices.summarize_search_terms(read_input(spark, data_dir, "event_export"))


def payment_method_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion by payment method to help detect a failing method."""
    return choices.summarize_payment_methods(
        read_input(spark, data_dir, "event_export")
    )


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare experiment variants by visitor conversion rate."""
    return experiments.compute_variant_results(
        read_input(spark, data_dir, "event_export")
    )


def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return buyers.compute_rfm_scores(orders(read_staged(spark, data_dir)), as_of)


def repeat_order_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the share of buyers who reorder within N days, to help schedule reminders."""
    return buyers.compute_second_order_curve(
        orders(read_staged(spark, data_dir)), as_of
    )


def stitch_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the visitor ids that are linked through signed-in accounts."""
    return identities.resolve_identities(read_input(spark, data_dir, "event_export"))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaigns by new and returning sessions, engagement, conversions and revenue."""
    return campaigns.build_campaign_report(read_staged(spark, data_dir))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute order revenue to channels with first-touch, last-touch and linear models."""
    staged = read_staged(spark, data_dir)
    touchpoints = sessions(staged, dimensions=attribution.CHANNEL)
    return attribution.attribute_revenue_by_channel(touchpoints, orders(staged))


def removal_effect_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to each medium by the drop in conversion probability without it."""
    staged = read_staged(spark, data_dir)
    return journeys.attribute_conversions(
        sessions(staged, dimensions=["traffic_medium"])
    )


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions with a view, add-to-cart and purchase for each item."""
    return merchandise.compute_item_conversion(read_staged(spark, data_dir))


def list_position_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-through and subsequent purchases by product list and position."""
    return lists.build_position_report(read_staged(spark, data_dir))


def abandoned_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that visitors added to the cart and neither purchased nor removed."""
    return merchandise.find_open_cart_items(read_staged(spark, data_dir))


def top_items_by_category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling items per category and week."""
    return merchandise.rank_weekly_best_sellers(
        purchased_items(read_staged(spark, data_dir))
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of items bought in the same orders, with confidence and lift."""
    return merchandise.compute_item_associations(
        purchased_items(read_staged(spark, data_dir))
    )


def net_revenue_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue from valid orders by order date, net of later refunds."""
    return refunds.compute_net_revenue(read_staged(spark, data_dir))


def item_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of units refunded to units sold for each item."""
    return refunds.compute_return_rates(read_staged(spark, data_dir))


def approx_visitor_rollups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily visitor sketches and merge them to estimate visitors over longer periods."""
    table = sketches.get_visitor_summary_table(spark, target or new_scratch_dir(spark))
    table.replace(sketches.build_daily_visitor_summaries(read_staged(spark, data_dir)))
    return sketches.estimate_visitor_rollups(table.read())


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session engagement, session size and order value per device."""
    staged = read_staged(spark, data_dir)
    session_mart = sessions(staged, dimensions=["device_category"])
    return sketches.estimate_engagement_quantiles(session_mart, transactions(staged))


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's most viewed full URLs, with approximate counts."""
    return sketches.find_frequent_urls(read_staged(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of traffic media."""
    return sketches.estimate_audience_overlap(read_staged(spark, data_dir))
