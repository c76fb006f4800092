"""Sync a newer export to the daily shards and rebuild only the changed dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, least, lit, when

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.dates import parse_event_date
from footfall.marts.catalog import DAILY_METRICS, MartStore
from footfall.operators.calendar import collect_distinct_dates
from footfall.operators.repeats import split_duplicate_candidates
from footfall.plans.backfill import rebuild_dates
from footfall.sources.export import ShardFolder, filter_date_range, read_export
from footfall.sources.files import Files
from footfall.sources.schema import RAW_EVENT
from footfall.sources.scratch import materialize, temporary_folder
from footfall.threads import map_concurrently

# Co-locate each visitor's events in ten-minute buckets: similar rows compress well in the shuffle.
SLICE_MICROS = 10 * 60 * 1_000_000


def sync_shards(
    spark: SparkSession, shards: str, export_path: str, first: date, target: str
) -> DataFrame:
    """Sync the shards and marts with an incoming export, for its dates on or after `first`.

    Returns each incoming date's `status` (new, changed or unchanged), its kept, added and removed
    row counts, and its sessions and revenue after the sync. Shards for other dates are not read.
    Safe to retry after an interruption: dates whose shards were already replaced are still rebuilt.
    """
    marts = MartStore(spark, target)
    existing = ShardFolder(spark, shards)
    files = Files(spark)
    marts.require_built()
    state_path = f"{target}/sync.json"
    with temporary_folder(spark) as temp_dir:
        incoming = ShardFolder(spark, temp_dir)
        incoming.add(filter_date_range(read_export(spark, export_path), first))
        dates = incoming.dates()
        diff_df = materialize(_diff_events(existing.read(dates), incoming.read(dates)))
        changed = collect_distinct_dates(diff_df.filter(col("status") != "unchanged"))
        stale = sorted(
            {*changed, *(files.read_json(state_path) or {}).get("stale_dates", [])}
        )
        files.write_json(state_path, {"stale_dates": stale})
        days = map(date.fromisoformat, changed)
        map_concurrently(
            spark, lambda day: existing.replace(day, incoming.read([day])), days
        )

    if stale:
        days = list(map(date.fromisoformat, stale))
        rebuild_dates(marts, existing.read(days), days)
        files.write_json(state_path, {"stale_dates": []})
    metrics_df = marts.table(DAILY_METRICS).read(dates)
    metrics_df = metrics_df.select("event_date", "total_sessions", "total_revenue_usd")
    return materialize(diff_df.join(metrics_df, "event_date", "left"))


def _diff_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Diff full event rows per date, counting duplicates and ignoring ingestion time.

    Only each side's duplicate candidates are pre-aggregated before the shuffle. Pre-aggregating
    all events would buffer them in memory and spill to disk for negligible savings.
    """
    is_old = col("is_old")
    old_count = col("old")
    new_count = col("new")
    combined = existing.withColumn("is_old", lit(True)).union(
        incoming.withColumn("is_old", lit(False))
    )
    keys = [*RAW_EVENT.names, "is_old"]
    unique, candidates = split_duplicate_candidates(combined.select(keys), keys)
    counts = unique.withColumn("count", lit(1).cast("long")).union(
        candidates.groupBy(keys).count()
    )
    bucketed = counts.withColumn("slice", floor(col("event_timestamp") / SLICE_MICROS))
    repartitioned = bucketed.repartition("user_pseudo_id", "slice")
    event_counts = repartitioned.groupBy(*RAW_EVENT.names, "slice").agg(
        sum_or_zero(when(is_old, col("count"))).alias("old"),
        sum_or_zero(when(~is_old, col("count"))).alias("new"),
    )
    matched_count = F.sum(least(old_count, new_count))
    status = when(F.sum(old_count) == 0, "new").when(
        bool_or(old_count != new_count), "changed"
    )
    return event_counts.groupBy(
        parse_event_date(col("event_date")).alias("event_date")
    ).agg(
        status.otherwise("unchanged").alias("status"),
        matched_count.alias("kept_rows"),
        (F.sum(new_count) - matched_count).alias("added_rows"),
        (F.sum(old_count) - matched_count).alias("removed_rows"),
    )
