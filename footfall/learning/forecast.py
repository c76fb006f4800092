"""Forecast next week's sessions and revenue per country with a linear trend and weekday effects."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.nulls import all_not_null
from footfall.sources.scratch import materialize

FORECAST_DAYS = 7
# Forecasts below this threshold, including negative ones, are reported as 0.
MIN_FORECAST = 1e-6


def forecast_by_country(
    sessions: DataFrame, transactions: DataFrame, days_ahead: int = FORECAST_DAYS
) -> DataFrame:
    """Return least-squares forecasts for the days after the last date with sessions.

    All countries share the training dates, so each forecast is the same weighted sum of a country's
    daily values, and one aggregation fits every series. Dates with no data for a country count as
    0. Forecasts are null unless there are at least eight training dates covering all weekdays.
    """
    key_columns = ["country", unix_date("event_date").alias("day")]
    session_rows = sessions.select(*key_columns, lit(1).alias("sessions"))
    revenue_rows = transactions.select(
        *key_columns, col("revenue_usd").alias("revenue")
    )
    daily_metrics = materialize(
        session_rows.unionByName(revenue_rows, allowMissingColumns=True)
        .groupBy("country", "day")
        .agg(
            sum_or_zero("sessions").alias("sessions"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    has_sessions = col("sessions") > 0
    active_days = (
        daily_metrics.filter(has_sessions & all_not_null("day"))
        .select("day")
        .distinct()
    )
    training_days = [row.day for row in active_days.collect()]
    last_day = max(training_days, default=0)
    forecasts = [
        _forecast(training_days, last_day + 1 + offset) for offset in range(days_ahead)
    ]
    return (
        daily_metrics.filter(col("day").isin(training_days))
        .groupBy("country")
        .agg(
            array(*forecasts).alias("forecasts"),
            bool_or(has_sessions).alias("was_visited"),
        )
        .filter("was_visited")
        .select("country", inline("forecasts"))
    )


def _forecast(training_days: Sequence[int], target: int) -> Column:
    weight = _forecast_weight(training_days, target)

    def predict(metric: str) -> Column:
        value = F.sum(col(metric) * weight)
        return (
            when(value < MIN_FORECAST, 0.0).otherwise(value).alias(f"{metric}_forecast")
        )

    forecast_date = date_from_unix_date(lit(target)).alias("forecast_date")
    return struct(forecast_date, predict("sessions"), predict("revenue"))


def _forecast_weight(training_days: Sequence[int], target: int) -> Column:
    """Return the weight of the observation on `day` in the forecast for `target`.

    The weight combines a weekday-mean term and a slope term proportional to the day's deviation
    from the mean date of its weekday. Day offsets and weekdays are relative to `target`.
    """
    offsets = [day - target for day in training_days]
    by_weekday = [
        [offset for offset in offsets if offset % 7 == weekday] for weekday in range(7)
    ]
    if len(offsets) < 8 or not all(by_weekday):
        return lit(None).cast("double")
    mean_offsets = [fmean(days) for days in by_weekday]
    sum_of_squares = sum((offset - mean_offsets[offset % 7]) ** 2 for offset in offsets)

    weekday = pmod(col("day") - target, lit(7))
    deviation = col("day") - target - lit(mean_offsets)[weekday]
    mean_term = when(weekday == 0, 1 / len(by_weekday[0])).otherwise(0)
    return mean_term - deviation * mean_offsets[0] / sum_of_squares
