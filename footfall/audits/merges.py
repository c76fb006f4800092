"""Pre-merge key validation and post-merge drift detection for marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, count_if, lit, struct, when

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.nulls import all_not_null
from footfall.marts.catalog import Mart
from footfall.marts.sessions import SESSION_KEY


def find_merge_key_violations(
    mart: Mart, stored: DataFrame, source: DataFrame
) -> DataFrame:
    """Find source keys that a merge would reject or leave duplicated.

    The finding is the first that applies: `null_key` (reinserted by every merge), `conflict`,
    `repeated_new` or `repeated_stored`. Key columns after the date are cast to strings.
    """
    is_stored = col("is_stored")
    counts = (
        union_with_source_flag(stored, source)
        .groupBy(*mart.key)
        .agg(
            count_if(~is_stored).alias("source_rows"),
            count_if(is_stored).alias("stored_rows"),
        )
    )
    source_count = col("source_rows")
    stored_count = col("stored_rows")
    finding = (
        when(~all_not_null(*mart.key), "null_key")
        .when((source_count > 1) & (stored_count > 0), "conflict")
        .when(source_count > 1, "repeated_new")
        .when(stored_count > 1, "repeated_stored")
    )
    key_1, key_2, *_ = [*map(col, mart.key[1:]), lit(None)]
    return counts.filter((source_count > 0) & finding.isNotNull()).select(
        lit(mart.name).alias("mart"),
        "event_date",
        key_1.cast("string").alias("key_1"),
        key_2.cast("string").alias("key_2"),
        source_count,
        stored_count,
        finding.alias("finding"),
    )


def detect_session_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find session keys where the merged mart differs from a rebuild of the same dates.

    The finding is the first that applies: `missing`, `withdrawn`, `repeated` or `stale`.
    """
    is_stored = col("is_stored")
    non_key_values = struct(
        *(name for name in stored.columns if name not in SESSION_KEY)
    )
    per_key = (
        union_with_source_flag(stored, rebuilt)
        .groupBy(*SESSION_KEY)
        .agg(
            count_if(is_stored).alias("stored_rows"),
            sum_or_zero(when(is_stored, col("total_events"))).alias("stored_events"),
            sum_or_zero(when(~is_stored, col("total_events"))).alias("rebuilt_events"),
            any_value(when(is_stored, non_key_values), True).alias("stored"),
            any_value(when(~is_stored, non_key_values), True).alias("rebuilt"),
        )
    )
    finding = (
        when(col("stored").isNull(), "missing")
        .when(col("rebuilt").isNull(), "withdrawn")
        .when(col("stored_rows") > 1, "repeated")
        .when(col("stored") != col("rebuilt"), "stale")
    )
    return per_key.filter(finding.isNotNull()).select(
        *SESSION_KEY,
        finding.alias("finding"),
        "stored_rows",
        "stored_events",
        "rebuilt_events"
    )


def union_with_source_flag(stored: DataFrame, other: DataFrame) -> DataFrame:
    """Union both DataFrames, adding an `is_stored` flag to mark each row's origin."""
    return stored.withColumn("is_stored", lit(True)).unionByName(
        other.withColumn("is_stored", lit(False))
    )
