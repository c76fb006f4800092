"""Purchase propensity scoring for known visitors."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, percentile

from footfall.learning.features import snapshots, visitor_days
from footfall.sources.scratch import materialize

HORIZON_DAYS = 14
TRAINING_PERIODS = 6
REGULARIZATION = 0.01
# Digits beyond this precision depend on task completion order and would differ between runs.
SCORE_DIGITS = 6


def predict_purchase_probabilities(
    staged: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Score each visitor seen before `cutoff` for a purchase in the following `horizon_days`.

    A logistic regression is trained on snapshots at earlier cutoffs, whose label windows also end
    before `cutoff`. `training_periods` caps the number of snapshots, and so the labelled examples
    per visitor; features always cover the full history. If the history is shorter than two
    horizons, a shorter label window is used. Because purchase intent decays, probabilities are then
    extrapolated to the horizon by the square root of time. Events on or after `cutoff` only
    populate `purchased`, for evaluating the scores.
    """
    daily_activity = materialize(visitor_days(staged))
    history = daily_activity.filter(col("event_date") < cutoff)
    history_days = _count_history_days(history, cutoff)
    label_days = max(min(horizon_days, history_days // 2), 1)
    training_cutoffs = [
        cutoff - timedelta(lag)
        for lag in range(label_days, history_days, label_days)[:training_periods]
    ]
    has_purchased = col("outcome") > 0
    examples = snapshots(history, training_cutoffs, "purchases", label_days)
    examples = materialize(
        examples.select("features", has_purchased.cast("double").alias("label"))
    )

    scored = _with_purchase_probability(
        snapshots(daily_activity, [cutoff], "purchases", horizon_days),
        examples,
        history,
    )
    horizon_scale = math.sqrt(horizon_days / label_days) if training_cutoffs else 1
    score = F.round(1 - F.pow(1 - col("chance"), horizon_scale), SCORE_DIGITS).alias(
        "score"
    )
    return scored.select(
        "user_pseudo_id", "prior_events", has_purchased.alias("purchased"), score
    )


def _count_history_days(history: DataFrame, cutoff: date) -> int:
    """Return the history length in days, using the 99th percentile to ignore bad timestamps."""
    age_days = datediff(lit(cutoff), "event_date")
    return int(history.agg(percentile(age_days, 0.99)).first()[0] or 0)


def _with_purchase_probability(
    visitors: DataFrame, examples: DataFrame, history: DataFrame
) -> DataFrame:
    total, positives = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < positives < total:
        model = LogisticRegression(regParam=REGULARIZATION).fit(examples)
        return model.transform(visitors).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    if not total:
        total, positives = history.agg(
            count("*"), count_if(col("purchases") > 0)
        ).first()
    # Training needs both classes, so fall back to the Laplace-smoothed purchase rate.
    return visitors.withColumn("chance", lit((positives + 1) / (total + 2)))
