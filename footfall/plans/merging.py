"""Incrementally merge newly built rows into a stored mart."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from footfall.marts.catalog import Mart, MartStore
from footfall.operators.calendar import collect_distinct_dates
from footfall.operators.merge import upsert, upsert_unique
from footfall.sources.tables import DatePartitionedTable

# Days before the as-of date that a daily run reprocesses to pick up late-arriving events.
LOOKBACK_DAYS = 3


class MergeConflictError(ValueError):
    """Raised in strict mode when multiple source rows match the same target key."""


@dataclass(frozen=True)
class MergeRules:
    """Options for handling null keys and conflicts in a merge.

    With `null_safe`, nulls in key columns match each other; otherwise every merge inserts such rows
    again. With `strict`, a conflict fails the whole merge instead of being quarantined.
    """

    null_safe: bool = False
    strict: bool = False


def lookback_start(as_of: date, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the first date of a daily run's lookback window."""
    if lookback_days < 0:
        raise ValueError("The lookback cannot be negative")
    return as_of - timedelta(days=lookback_days)


def merge_into(
    marts: MartStore,
    mart: Mart,
    source_df: DataFrame,
    run_id: str,
    rules: MergeRules = MergeRules(),
    on_staged: Callable[[], None] | None = None,
) -> None:
    """Upsert `source_df` on the mart's key, reading and rewriting only the affected date partitions.

    `source_df` is read multiple times and should be materialized.
    """
    table = marts.table(mart)
    target_df = table.read(collect_distinct_dates(source_df))
    if mart.key_repeats:
        merged_df, conflicts_df = upsert(
            target_df, source_df, mart.key, rules.null_safe
        )
        if rules.strict:
            _raise_on_conflicts(conflicts_df, mart)
        else:
            _quarantine_conflicts(conflicts_df, marts.quarantine(mart), run_id)
    else:
        merged_df = upsert_unique(target_df, source_df, mart.key, rules.null_safe)
    table.replace_dates(merged_df, change_id=run_id, on_staged=on_staged)


def _raise_on_conflicts(conflicts_df: DataFrame, mart: Mart) -> None:
    example = conflicts_df.select(*mart.key).first()
    if example is not None:
        raise MergeConflictError(
            f"Several source rows match a stored key of {mart.name}, such as {example.asDict()}"
        )


def _quarantine_conflicts(
    conflicts_df: DataFrame, quarantine: DatePartitionedTable, run_id: str
) -> None:
    """Append conflicts to quarantine, skipping rows written by an earlier attempt of this run."""
    new_conflicts_df = conflicts_df.withColumn("run_id", lit(run_id))
    if quarantine.exists():
        new_conflicts_df = new_conflicts_df.exceptAll(
            quarantine.read().filter(col("run_id") == run_id)
        )
        quarantine.append(new_conflicts_df)
    else:
        quarantine.replace(new_conflicts_df)
