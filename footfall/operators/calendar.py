"""Helpers for collecting distinct dates and building date spines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence


def collect_distinct_dates(
    df: DataFrame, column: str = "event_date"
) -> list[str | None]:
    """Collect distinct dates to the driver. The result is bounded by date range, not row count.

    Dates are returned as strings because a bad clock can produce years outside Python's date range.
    """
    dates_df = df.select(column).distinct().select(col(column).cast("string"))
    return [row[0] for row in dates_df.collect()]


def build_date_spine(df: DataFrame, column: str = "event_date") -> DataFrame:
    """Return one row per calendar date from the earliest through the latest date in `df`."""
    date_range_df = df.agg(sequence(F.min(column), F.max(column)).alias("dates"))
    return date_range_df.select(explode("dates").alias(column))
