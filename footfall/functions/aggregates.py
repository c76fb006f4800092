"""Aggregates with fixed-size state, so large groups are partially aggregated before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    unix_micros,
    when,
)


def any_row(condition: Column) -> Column:
    """Return whether any row in the group satisfies the condition; false instead of null."""
    return coalesce(bool_or(condition), lit(False))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def earliest_value(column: str, timestamp_column: str = "event_timestamp") -> Column:
    """Return the earliest non-null value, breaking ties by the smallest value."""
    return _min_by_non_null(column, col(timestamp_column))


def latest_value(column: str, timestamp_column: str = "event_timestamp") -> Column:
    """Return the latest non-null value, breaking ties by the smallest value."""
    return _min_by_non_null(column, bitwise_not(unix_micros(timestamp_column)))


def _min_by_non_null(column: str, sort_key: Column) -> Column:
    candidate = struct(sort_key.alias("order"), col(column).alias("value"))
    return F.min(when(col(column).isNotNull(), candidate))["value"]
