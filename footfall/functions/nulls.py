"""Expressions for explicit null filtering and ordering."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def nulls_last(*columns: str) -> list[Column]:
    """Return the fields of a struct sort key that orders by these columns with nulls last."""
    return [
        field
        for name in columns
        for field in (col(name).isNull().alias(f"{name}_is_null"), col(name))
    ]
