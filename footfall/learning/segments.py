"""Visitor segmentation by shopping behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, log1p

from footfall.functions.nulls import all_not_null
from footfall.learning.features import action_counts
from footfall.sources.scratch import materialize
from footfall.threads import map_concurrently

NUM_SEGMENTS = 5
# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4
MAX_ITERATIONS = 100

COUNT_COLUMNS = ("events", "sessions", "item_views", "cart_adds", "purchases")


def cluster_visitors(staged: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each visitor's activity counts and segment, numbered from least to most active.

    Segments are k-means clusters of the log-transformed counts. Most visitors have the same few
    small counts, so the model is trained on the distinct points, weighted by visitor count.
    """
    visitors = materialize(
        staged.filter(all_not_null("user_pseudo_id"))
        .groupBy("user_pseudo_id")
        .agg(
            count("*").alias("events"),
            count_distinct("ga_session_id").alias("sessions"),
            *action_counts("item_views", "cart_adds", "purchases"),
        )
    )
    points = materialize(_with_features(visitors.groupBy(*COUNT_COLUMNS).count()))
    if points.count() < 2:
        return visitors.withColumn("segment", lit(1))

    estimators = [
        KMeans(k=num_segments, weightCol="count", maxIter=MAX_ITERATIONS, seed=seed)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = map_concurrently(
        staged.sparkSession, lambda kmeans: kmeans.fit(points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    predictions = best_model.transform(_with_features(visitors))
    return predictions.select(
        *visitors.columns, segment_ids[col("prediction")].alias("segment")
    )


def _with_features(df: DataFrame) -> DataFrame:
    log_counts = {f"log_{name}": log1p(name) for name in COUNT_COLUMNS}
    assembler = VectorAssembler(inputCols=list(log_counts), outputCol="features")
    return assembler.transform(df.withColumns(log_counts))
