"""Named queries that train a model on a data folder's event export and apply it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.learning.anomalies import SessionNorms, compute_session_signals
from footfall.learning.forecast import forecast_by_country
from footfall.learning.propensity import predict_purchase_probabilities
from footfall.learning.recommendations import recommend_items
from footfall.learning.segments import cluster_visitors
from footfall.marts.purchases import transactions
from footfall.marts.sessions import sessions
from footfall.marts.staging import flatten_events, read_staged
from footfall.sources.export import filter_date_range
from footfall.sources.inputs import DEFAULT_AS_OF, read_input
from footfall.sources.scratch import materialize

# Models train on data before this date, which leaves a two-week holdout for evaluation.
DEFAULT_CUTOFF = date(2024, 2, 17)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each known visitor's probability of purchasing within the next 14 days."""
    return predict_purchase_probabilities(read_staged(spark, data_dir), cutoff)


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unseen items to each visitor based on views, cart adds and purchases."""
    export = read_input(spark, data_dir, "event_export")
    history = filter_date_range(export, date.min, cutoff - timedelta(days=1))
    return recommend_items(flatten_events(history))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by shopping behaviour."""
    return cluster_visitors(read_staged(spark, data_dir))


def forecast_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's sessions and revenue per country from trend and weekday."""
    staged = read_staged(spark, data_dir)
    return forecast_by_country(
        sessions(staged, dimensions=["country"]), transactions(staged)
    )


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of normal session behaviour and compute each session's anomaly score."""
    signals = materialize(compute_session_signals(read_staged(spark, data_dir)))
    return SessionNorms.learn(signals).score(signals)
