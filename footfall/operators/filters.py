"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on `column` so filters don't recompute it. Rows are unchanged.

    Spark pushes a filter below a projection by inlining the column's expression, which doubles the
    cost of a parameter lookup. It cannot push a filter below a generator that produces the column.
    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(column, explode(array(column)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive column is null, without evaluating it twice."""
    return with_pushdown_barrier(df, column).filter(col(column).isNotNull())
