"""Collect each group's events into a bounded, ordered array for sequence pattern matching."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from footfall.operators.joins import join_null_safe, lookup_side


def collect_traces(
    events_df: DataFrame,
    keys: Sequence[str],
    prune_fn: Callable[[DataFrame], DataFrame],
    max_events: int,
) -> DataFrame:
    """Collect each group's events into `trace`, a sorted array of (`time`, `step`) structs.

    Groups with more than `max_events` events are first passed to `prune_fn`. It must reduce each
    group to a bounded number of events that give the caller the same result, without collecting the
    group in one task. This bounds array size without truncating results. `events_df` is read
    multiple times and should be materialized.
    """
    group_sizes_df = events_df.groupBy(*keys).count()
    large_groups_df = lookup_side(
        group_sizes_df.filter(col("count") > max_events).drop("count")
    )
    if not large_groups_df.isEmpty():
        pruned_df = prune_fn(
            join_null_safe(events_df, large_groups_df, keys, "left_semi")
        )
        events_df = join_null_safe(
            events_df, large_groups_df, keys, "left_anti"
        ).unionByName(pruned_df)
    event_array = collect_list(struct("time", "step"))
    return events_df.groupBy(*keys).agg(sort_array(event_array).alias("trace"))
