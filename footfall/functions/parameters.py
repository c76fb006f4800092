"""Lookups in an event's `event_params`, an array of key/value entries.

The array may contain null entries, null keys and duplicate keys, so it cannot be converted to a
map. Unlike a lambda, searching the keys with `array_position` supports codegen, and it lets nested
column pruning skip the large string values in Parquet when a job only needs integer parameters.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    expr,
    sort_array,
    when,
)

# SQL templates for the value at an index. The last falls back to the integer cast to a string.
INT_VALUE_SQL = "get(event_params.value.int_value, {index})"
STRING_VALUE_SQL = "get(event_params, {index}).value.string_value"
STRING_OR_INT_VALUE_SQL = f"coalesce({STRING_VALUE_SQL}, string(get(event_params, {{index}}).value.int_value))"


def get_int_parameter(key: str) -> Column:
    """Return the integer value of the first entry with this exact key; strings are never cast."""
    return expr(build_parameter_sql(key, INT_VALUE_SQL))


def get_string_parameter(key: str) -> Column:
    """Return the string value of the first entry with this exact key."""
    return expr(build_parameter_sql(key, STRING_VALUE_SQL))


def build_parameter_sql(key: str, sql_template: str) -> str:
    """Build a parameter lookup as a SQL expression, so it can also be used in a catalog view."""
    return sql_template.format(
        index=f"int(array_position(event_params.key, {to_sql_literal(key)}) - 1)"
    )


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has_duplicate_parameter(keys: Iterable[str]) -> Column:
    """Return whether any of the keys occurs more than once in the event; never null."""
    param_keys = col("event_params.key")
    duplicate_checks = (
        array_size(array_remove(param_keys, key)) < array_size(param_keys) - 1
        for key in keys
    )
    return when(_has_duplicates(param_keys), reduce(or_, duplicate_checks)).otherwise(
        False
    )


def sort_parameters_by_key() -> Column:
    """Return `event_params` with duplicate keys adjacent, sorting only if there are duplicates."""
    entries = col("event_params")
    return when(_has_duplicates(entries["key"]), sort_array(entries)).otherwise(entries)


def _has_duplicates(values: Column) -> Column:
    return array_size(array_distinct(values)) < array_size(values)
