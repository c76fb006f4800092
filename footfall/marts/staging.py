"""Staging view that flattens the nested export into typed columns. All marts read from it."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, expr, format_string

from footfall.functions.dates import parse_event_date
from footfall.functions.parameters import (
    STRING_OR_INT_VALUE_SQL,
    INT_VALUE_SQL,
    STRING_VALUE_SQL,
    build_parameter_sql,
    has_duplicate_parameter,
)
from footfall.operators.filters import filter_not_null
from footfall.sources.inputs import read_input

STAGING_VIEW = "staged_events"

# Staged column name -> (event parameter key, SQL that extracts its value).
PARAMETER_COLUMNS = {
    "ga_session_id": ("ga_session_id", INT_VALUE_SQL),
    "ga_session_number": ("ga_session_number", INT_VALUE_SQL),
    "engagement_time_msec": ("engagement_time_msec", INT_VALUE_SQL),
    "session_engaged": ("session_engaged", STRING_OR_INT_VALUE_SQL),
    "page_location": ("page_location", STRING_VALUE_SQL),
    "page_title": ("page_title", STRING_VALUE_SQL),
    "page_referrer": ("page_referrer", STRING_VALUE_SQL),
    "param_item_id": ("item_id", STRING_VALUE_SQL),
    "param_item_name": ("item_name", STRING_VALUE_SQL),
}
STAGED_PARAMETERS = tuple(key for key, _ in PARAMETER_COLUMNS.values())

# Staged column name -> source field in the export.
FIELD_COLUMNS = {
    "transaction_id": "ecommerce.transaction_id",
    "revenue_usd": "ecommerce.purchase_revenue_in_usd",
    "total_item_quantity": "ecommerce.total_item_quantity",
    "items": "items",
    "device_category": "device.category",
    "operating_system": "device.operating_system",
    "browser": "device.web_info.browser",
    "country": "geo.country",
    "city": "geo.city",
    "traffic_source": "traffic_source.source",
    "traffic_medium": "traffic_source.medium",
    "traffic_campaign": "traffic_source.name",
}

STAGED_COLUMNS = (
    "event_date",
    "timestamp_micros(event_timestamp) AS event_timestamp",
    "event_name",
    "user_pseudo_id",
    *(
        f"{build_parameter_sql(*lookup)} AS {name}"
        for name, lookup in PARAMETER_COLUMNS.items()
    ),
    *(f"{field} AS {name}" for name, field in FIELD_COLUMNS.items()),
)


def flatten_events(
    export_df: DataFrame, strict: bool = False, extra: Sequence[Column | str] = ()
) -> DataFrame:
    """Flatten each row of a batch or streaming export, without filtering or cleaning.

    A duplicate event parameter resolves to its first value. With `strict` it fails the job instead,
    regardless of which columns are read. `extra` selects additional export columns, such as
    `received_at`.
    """
    if strict:
        message = format_string(
            "A parameter occurs twice in event %s at %s",
            "event_name",
            "event_timestamp",
        )
        has_unique_parameters = ~has_duplicate_parameter(STAGED_PARAMETERS)
        export_df = export_df.filter(
            assert_true(has_unique_parameters, message).isNull()
        )
    return export_df.select(*_staged_columns(), *extra)


def parse_event_dates(events_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the `event_date` string. Invalid dates become null, or fail the job with `strict`."""
    return events_df.withColumn(
        "event_date", parse_event_date(col("event_date"), strict)
    )


def filter_dated_events(staged_df: DataFrame) -> DataFrame:
    """Parse `event_date` and drop events whose date is missing or invalid."""
    return filter_not_null(parse_event_dates(staged_df), "event_date")


def read_staged(
    spark: SparkSession, data_dir: str, table: str = "event_export"
) -> DataFrame:
    """Read an export table from `data_dir` and flatten it into staged events."""
    return flatten_events(read_input(spark, data_dir, table))


@cache
def _staged_columns() -> tuple[Column, ...]:
    """Build the staged columns. Cached, as every job needs them and each costs several JVM calls."""
    return tuple(map(expr, STAGED_COLUMNS))
