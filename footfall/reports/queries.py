"""Named queries that each compute a dashboard report directly from a data directory's export."""

from pyspark.sql import DataFrame, SparkSession

from footfall.marts.daily import daily_metrics_from_events
from footfall.marts.purchases import purchased_items
from footfall.marts.sessions import funnel
from footfall.marts.staging import read_staged
from footfall.reports import figures


def report_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue."""
    return figures.total_revenue(_load_daily_metrics(spark, data_dir))


def report_items_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of items purchased."""
    return figures.items_purchased(_load_daily_metrics(spark, data_dir))


def report_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases as a percentage of sessions across all dates."""
    return figures.conversion_rate(_load_daily_metrics(spark, data_dir))


def report_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average revenue per purchase across all dates."""
    return figures.avg_order_value(_load_daily_metrics(spark, data_dir))


def report_bounced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of bounced sessions."""
    return figures.bounced_sessions(_load_daily_metrics(spark, data_dir))


def report_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most purchased items by quantity."""
    return figures.top_items(purchased_items(read_staged(spark, data_dir)))


def report_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count for each of the seven funnel steps."""
    return figures.purchase_funnel(funnel(read_staged(spark, data_dir)))


def report_revenue_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, purchases and average order value per date."""
    return figures.revenue_by_date(_load_daily_metrics(spark, data_dir))


def report_visits_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits and bounced visits per date."""
    return figures.visits_by_date(_load_daily_metrics(spark, data_dir))


def report_conversion_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate per date as a percentage."""
    return figures.conversion_by_date(_load_daily_metrics(spark, data_dir))


def _load_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_metrics_from_events(read_staged(spark, data_dir))
