"""Validation, profiling and deduplication of the raw export."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    length,
    lit,
    posexplode_outer,
    when,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.dates import parse_event_date, utc_date
from footfall.functions.events import has_event_name
from footfall.functions.nulls import all_not_null
from footfall.functions.parameters import (
    sort_parameters_by_key,
    get_int_parameter,
    has_duplicate_parameter,
)
from footfall.marts.purchases import is_transaction
from footfall.marts.staging import STAGED_PARAMETERS, filter_dated_events
from footfall.operators.repeats import split_duplicate_candidates
from footfall.sources.parquet import overwrite_table, unsorted_writes
from footfall.sources.schema import EXPORT, RAW_EVENT, require_fields

# Errors that abort a strict build or fail a check. Other errors only exclude a row from some marts.
QUARANTINE_REASONS = ("bad_date", "no_name", "repeated_parameter")

# Partitioned into `verdict=accepted` (valid input for a strict run) and `verdict=quarantined`.
SCREENED_EVENTS = "screened_events"


def faults() -> dict[str, Column]:
    """Map each validation error name to the predicate that detects it in an export row."""
    is_complete = all_not_null(
        "ecommerce.transaction_id", "ecommerce.purchase_revenue_in_usd"
    )
    return {
        "bad_date": parse_event_date(col("event_date")).isNull(),
        "no_name": col("event_name").isNull(),
        "repeated_parameter": has_duplicate_parameter(STAGED_PARAMETERS),
        "no_visitor": col("user_pseudo_id").isNull(),
        "no_session": get_int_parameter("ga_session_id").isNull(),
        "incomplete_purchase": has_event_name("purchase") & ~is_complete,
    }


def screen_export(export: DataFrame, target: str) -> DataFrame:
    """Write the export to accepted and quarantined partitions and return daily error counts.

    `export` must be read with its files' own schema so that it can be validated against the
    declared schema. It is scanned once, and rows are written to their partition without a sort.
    Each stored row lists its validation errors in `faults`, from which the counts are computed.
    """
    require_fields(export.schema, EXPORT)
    error_labels = [
        when(predicate, name).otherwise("") for name, predicate in faults().items()
    ]
    errors = array_remove(array(*error_labels), "")
    status = when(_is_rejected(), "quarantined").otherwise("accepted")
    validated = export.withColumn("faults", errors).withColumn("verdict", status)
    with unsorted_writes(export.sparkSession):
        stored = overwrite_table(validated, f"{target}/{SCREENED_EVENTS}", "verdict")
    return _count_validation_errors(stored)


def profile_parameters(export: DataFrame) -> DataFrame:
    """Profile frequency, value types, cardinality and length per event name and parameter key."""
    entries = (
        export.select("event_name", sort_parameters_by_key().alias("entries"))
        .select("*", posexplode_outer("entries").alias("index", "entry"))
        .filter(col("entry").isNotNull())
    )
    previous = get("entries", col("index") - 1)
    is_first_occurrence = previous.isNull() | ~previous["key"].eqNullSafe(
        col("entry.key")
    )
    str_value = col("entry.value.string_value")
    int_value = col("entry.value.int_value")
    return entries.groupBy("event_name", col("entry.key").alias("param_key")).agg(
        count("*").alias("entries"),
        count_if(is_first_occurrence).alias("events"),
        count(str_value).alias("text_entries"),
        count(int_value).alias("int_entries"),
        count_if(str_value.isNull() & int_value.isNull()).alias("empty_entries"),
        count_distinct(coalesce(str_value, int_value.cast("string"))).alias(
            "distinct_values"
        ),
        F.max(length(str_value)).alias("max_text_length"),
    )


def distinct_events(export: DataFrame) -> DataFrame:
    """Deduplicate events, returning the export schema plus `last_received_at` and `copies`.

    There is no event id, so rows are duplicates if they match on every column but `received_at`.
    Hashes are only used to identify definitely unique events, which skip the shuffle. The rest are
    compared as full rows, since hashes can collide. `export` is read three times.
    """
    unique_events, candidates = split_duplicate_candidates(
        export.select(EXPORT.names), RAW_EVENT.names
    )
    deduplicated = candidates.groupBy(*RAW_EVENT.names).agg(
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received_at"),
        count("*").alias("copies"),
    )
    single_copy_cols = {
        "last_received_at": col("received_at"),
        "copies": lit(1).cast("long"),
    }
    return unique_events.withColumns(single_copy_cols).unionByName(deduplicated)


def profile_delivery_delays(staged: DataFrame) -> DataFrame:
    """Aggregate events and revenue by the delay in days from `event_date` to `received_at`.

    `share_delivered` is the cumulative share of events received within that delay.
    """
    days_late = datediff(utc_date("received_at"), "event_date").alias("days_late")
    per_delay = filter_dated_events(staged).groupBy(days_late)
    delays = per_delay.agg(
        count("*").alias("events"),
        sum_or_zero(when(is_transaction(), col("revenue_usd"))).alias("revenue_usd"),
    )
    # There is only one row per delay, so an unpartitioned window is safe.
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_sum = F.sum("events")
    return delays.withColumn(
        "share_delivered", event_sum.over(running_window) / event_sum.over(full_window)
    )


def _count_validation_errors(validated: DataFrame) -> DataFrame:
    """Count total rows, rows with each validation error and rejected rows per UTC received date."""
    return validated.groupBy(utc_date("received_at").alias("received_date")).agg(
        count("*").alias("events"),
        *(count_if(array_contains("faults", name)).alias(name) for name in faults()),
        count_if(_is_rejected()).alias("rejected"),
    )


def _is_rejected() -> Column:
    return arrays_overlap("faults", lit(list(QUARANTINE_REASONS)))
