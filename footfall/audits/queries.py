"""Named audit queries over a data directory.

Mart audits use the marts stored in `target` if given, and otherwise build them from the directory.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.audits import consistency, deliveries, merges, orders
from footfall.audits.run_history import RunHistory
from footfall.audits.stored import audit_marts
from footfall.marts.catalog import EVENT_MARTS, SESSIONS, Mart, MartStore
from footfall.marts.purchases import purchased_items, transactions
from footfall.marts.sessions import SESSION_KEY, sessions
from footfall.marts.staging import flatten_events, read_staged
from footfall.operators.merge import upsert_unique
from footfall.plans.merging import lookback_start
from footfall.plans.refresh import Refresh, build_rows
from footfall.sources.export import filter_date_range
from footfall.sources.inputs import DEFAULT_AS_OF, input_path, read_input
from footfall.sources.parquet import overwrite_table
from footfall.sources.scratch import materialize, new_scratch_dir

# The first date covered by the re-export.
DEFAULT_COMPARISON_START = date(2024, 2, 27)


def validate_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine events that would fail a strict build, and count validation errors per day."""
    raw_events = spark.read.parquet(input_path(data_dir, "event_export"))
    return deliveries.screen_export(raw_events, target or new_scratch_dir(spark))


def parameter_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the parameters and value types of each event type to detect tagging errors."""
    return deliveries.profile_parameters(read_input(spark, data_dir, "event_export"))


def dedupe_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the export and return each event's delivery count."""
    events = deliveries.distinct_events(read_input(spark, data_dir, "event_export"))
    return overwrite_table(
        events, f"{target or new_scratch_dir(spark)}/distinct_events"
    ).select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        col("received_at").alias("first_received_at"),
        "last_received_at",
        "copies",
    )


def reconcile_orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's revenue and quantity against its line items."""
    staged = read_staged(spark, data_dir)
    return orders.reconcile(transactions(staged), purchased_items(staged))


def check_merge_keys(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """List the keys that the next daily merge would reject or leave duplicated."""
    since = lookback_start(as_of)
    incoming = build_rows(
        _read_events_since(spark, data_dir, "event_reexport", since), EVENT_MARTS
    )
    if target:
        existing = {
            mart: _read_mart_since(spark, target, mart, since) for mart in EVENT_MARTS
        }
    else:
        existing = build_rows(
            _read_events_since(spark, data_dir, "event_export", since), EVENT_MARTS
        )
    findings = (
        merges.find_merge_key_violations(mart, existing[mart], incoming[mart])
        for mart in EVENT_MARTS
    )
    return reduce(DataFrame.unionByName, findings)


def check_mart_consistency(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Count keys that are duplicated or inconsistent across marts after a daily merge."""
    marts = MartStore(spark, target or _build_merged_target(spark, data_dir, as_of))
    return consistency.inconsistencies(marts.read_all())


def incremental_drift(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    comparison_start: date = DEFAULT_COMPARISON_START,
    target: str | None = None,
) -> DataFrame:
    """Find sessions that differ between the merged mart and a rebuild from the re-export."""

    def build_sessions(table: str) -> DataFrame:
        return sessions(
            flatten_events(_read_events_since(spark, data_dir, table, comparison_start))
        )

    rebuilt = materialize(build_sessions("event_reexport"))
    if target:
        return merges.detect_session_drift(
            _read_mart_since(spark, target, SESSIONS, comparison_start), rebuilt
        )
    source = rebuilt.filter(col("event_date") >= lookback_start(as_of))
    merged = upsert_unique(build_sessions("event_export"), source, SESSION_KEY)
    return merges.detect_session_drift(merged, rebuilt)


def audit_stored_marts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    comparison_start: date = DEFAULT_COMPARISON_START,
    target: str | None = None,
) -> DataFrame:
    """Report check failures, merge key violations and drift per mart and date."""
    target = target or _build_merged_target(spark, data_dir, as_of)
    return audit_marts(
        spark, target, input_path(data_dir, "event_reexport"), as_of, comparison_start
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many days late events and revenue arrive, to help size the lookback window."""
    return deliveries.profile_delivery_delays(_read_delivered_events(spark, data_dir))


def lookback_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events and revenue missing from the marts due to late arrival or failed runs."""
    history = RunHistory(read_input(spark, data_dir, "job_runs"))
    return history.lookback_misses(_read_delivered_events(spark, data_dir))


def replay_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily metrics as of each past run."""
    history = RunHistory(read_input(spark, data_dir, "job_runs"))
    return history.replay(_read_delivered_events(spark, data_dir))


def _read_events_since(
    spark: SparkSession, data_dir: str, table: str, since: date
) -> DataFrame:
    return filter_date_range(read_input(spark, data_dir, table), since)


def _read_mart_since(
    spark: SparkSession, target: str, mart: Mart, since: date
) -> DataFrame:
    return MartStore(spark, target).read(mart).filter(col("event_date") >= since)


def _build_merged_target(spark: SparkSession, data_dir: str, as_of: date) -> str:
    marts = MartStore(spark, new_scratch_dir(spark))
    Refresh(marts, read_input(spark, data_dir, "event_export")).apply()
    Refresh(
        marts, read_input(spark, data_dir, "event_reexport"), lookback_start(as_of)
    ).apply()
    return marts.root


def _read_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_events(
        read_input(spark, data_dir, "event_export"), extra=["received_at"]
    )
