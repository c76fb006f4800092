"""Joins on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from footfall.sources.scratch import materialize

# Maximum number of salt buckets per key.
NUM_SALTS = 4096

# Fraction of rows sampled to detect hot keys, and the target row count per salt bucket.
SAMPLE_FRACTION = 0.01
ROWS_PER_SALT = 500

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def lookup_side(
    rows: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the size limit.

    Above the limit the join uses a plain shuffle, which lets adaptive query execution split skewed
    partitions on the other side.
    """
    rows = materialize(rows)
    return broadcast(rows) if _measure_bytes(rows) <= max_broadcast_bytes else rows


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small enough, otherwise fall back to `join_salted`."""
    lookup_df = materialize(lookup_df)
    if _measure_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)
    return join_salted(rows, lookup_df, keys, how, spread_by)


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Perform a salted inner, left or semi join that tolerates arbitrary key skew in `rows`.

    Sampling detects up to `NUM_SALTS` hot keys, so any other key has only a tiny share of the rows.
    Each hot key is salted by `spread_by` into a number of buckets proportional to its size, and its
    lookup rows are replicated to each bucket. Sampling affects only partitioning, never the result.
    `rows` is read twice.
    """
    key_hash = xxhash64(*keys).alias("_key")
    salts_needed = ceil(col("count") / SAMPLE_FRACTION / ROWS_PER_SALT)
    counts_df = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash)
        .count()
        .filter(salts_needed > 1)
    )
    top_keys_df = counts_df.orderBy(desc("count")).limit(NUM_SALTS)
    hot_keys_df = materialize(
        top_keys_df.select("_key", least(salts_needed, lit(NUM_SALTS)).alias("_parts"))
    )
    if hot_keys_df.isEmpty():
        return rows.join(lookup_df, list(keys), how)
    salt_count = coalesce("_parts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", key_hash).join(
            broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_parts")

    left_df = add_salt(rows, pmod(xxhash64(spread_by), salt_count))
    right_df = add_salt(lookup_df, explode(sequence(lit(0), salt_count - 1)))
    return left_df.join(right_df, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named key columns using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task.

    A window or a join on the keys would send each group to a single task. Instead, rows are salted
    by `spread_by`, a column that varies within large groups. Aggregates are replicated only to the
    salts their group uses, so the overhead for small groups is negligible.
    `rows` is read twice and must be deterministic.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))
    per_group_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    per_salt_df = per_group_df.withColumn("_salt", explode("_salt"))
    return join_null_safe(salted_df, per_salt_df, [*keys, "_salt"]).drop("_salt")


def _measure_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
