"""Keyed upserts with SQL MERGE semantics: update when matched, otherwise insert, never delete."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    count_if,
    lit,
    spark_partition_id,
    struct,
    when,
)

from footfall.functions.nulls import all_not_null
from footfall.operators.joins import join_null_safe, with_group_aggregates
from footfall.sources.scratch import materialize


class UpsertResult(NamedTuple):
    """The merged rows and the conflicting source rows that could not be applied."""

    rows: DataFrame
    conflicts: DataFrame


def upsert_unique(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Upsert `source_df` into `target_df`, assuming keys are unique on both sides.

    A key containing a null never matches, so its row is inserted again unless `null_safe` is set.
    """
    source_keys_df = source_df.select(*keys)
    if null_safe:
        unmatched_df = join_null_safe(target_df, source_keys_df, keys, "left_anti")
    else:
        unmatched_df = target_df.join(source_keys_df, list(keys), "left_anti")
    return source_df.unionByName(unmatched_df)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> UpsertResult:
    """Upsert `source_df` into `target_df`, allowing any number of duplicate keys on either side.

    * If a key is not in the target, all its source rows are inserted.
    * If a target key has one source row, all its target rows are updated, preserving the row count.
    * If a target key has multiple source rows, the update is ambiguous. The target rows are left
      unchanged and the source rows are returned as conflicts.

    Nulls in key columns are handled as in `upsert_unique`.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    is_source = col("_is_source")
    combined_df = target_df.withColumn("_is_source", lit(False)).unionByName(
        source_df.withColumn("_is_source", lit(True))
    )
    # Rows with the same key may be exact duplicates, so salt by their input partition ID.
    combined_df = materialize(combined_df.withColumn("_origin", spark_partition_id()))
    with_counts_df = with_group_aggregates(
        combined_df,
        keys,
        spread_by="_origin",
        _source_rows=count_if(is_source),
        _stored_rows=count_if(~is_source),
        _update=any_value(when(is_source, struct(*value_cols)), True),
    )

    can_match = lit(True) if null_safe else all_not_null(*keys)
    is_target_key = can_match & (col("_stored_rows") > 0)
    is_updated = is_target_key & (col("_source_rows") == 1)
    is_conflict = is_source & is_target_key & ~is_updated
    updates = {
        name: when(is_updated, col("_update")[name]).otherwise(col(name))
        for name in value_cols
    }
    flagged_df = materialize(
        with_counts_df.filter(~(is_source & is_updated))
        .withColumns({**updates, "_is_conflict": is_conflict})
        .select(*target_df.columns, "_is_conflict")
    )
    merged_df, conflicts_df = (
        flagged_df.filter(col("_is_conflict") == flag) for flag in (False, True)
    )
    return UpsertResult(
        merged_df.select(target_df.columns), conflicts_df.select(target_df.columns)
    )
