"""Column expressions and joins shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    translate,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Return text that Python can decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def document_key() -> Column:
    """Return a non-null join key that distinguishes texts even with duplicate or null IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_range(count: Column) -> Column:
    """Return an array of the integers 0 to `count` - 1. `count` must be positive."""
    return sequence(lit(0), count - 1)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row by preventing the optimizer from inlining it."""
    return explode(array(expr))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    prepare_lookup: Callable[[DataFrame], DataFrame] = lambda side: side,
) -> tuple[DataFrame, str]:
    """Left join `lookup_df` on its `key` column, adding the match as a struct (null if unmatched).

    Return the joined DataFrame and the struct's collision-free column name. `prepare_lookup` is
    the last transformation applied to the lookup side before the join.
    """
    match_column, left_key, right_key = (
        unique_column_name(df, name) for name in ("found", "own_key", "other_key")
    )
    values = struct(*lookup_df.drop("key").columns)
    right_df = prepare_lookup(
        lookup_df.select(col("key").alias(right_key), values.alias(match_column))
    )
    joined = df.withColumn(left_key, key).join(
        right_df, col(left_key) == col(right_key), "left"
    )
    return joined.drop(left_key, right_key), match_column
