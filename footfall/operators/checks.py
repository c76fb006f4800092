"""Declarative column-level data quality checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from footfall.operators.joins import lookup_side
from footfall.threads import map_concurrently


class CheckKind(StrEnum):
    """Check type. NOT_NULL fails once per null row, UNIQUE once per duplicated non-null value."""

    NOT_NULL = "not_null"
    UNIQUE = "unique"


@dataclass(frozen=True)
class ColumnCheck:
    """A data quality constraint on one column of a table."""

    table: str
    column: str
    kind: CheckKind


def count_rows(
    name: str, table: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return a single row with the count of rows matching each condition."""
    return table.agg(
        *(count_if(condition).alias(label) for label, condition in conditions.items())
    )


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[ColumnCheck],
    count_fn: Callable[[str, DataFrame, Mapping[str, Column]], DataFrame] = count_rows,
) -> DataFrame:
    """Return one row per check with its row count, failure count and pass/fail status.

    All null checks on a table share one `count_fn` call. A failed check does not prevent the others
    from running.
    """
    null_checks: dict[str, list[ColumnCheck]] = {}
    results = []
    for check in checks:
        if CheckKind(check.kind) is CheckKind.NOT_NULL:
            null_checks.setdefault(check.table, []).append(check)
        else:
            results.append(_count_duplicates(tables[check.table], check))
    spark = next(iter(tables.values())).sparkSession
    results += map_concurrently(
        spark,
        lambda name: _count_nulls(tables[name], null_checks[name], count_fn),
        null_checks,
    )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def failing_rows(table: DataFrame, check: ColumnCheck) -> DataFrame:
    """Return the rows that violate `check`. The result is empty if the check passes."""
    if CheckKind(check.kind) is CheckKind.NOT_NULL:
        return table.filter(col(check.column).isNull())
    duplicates_df = table.groupBy(check.column).count().filter(col("count") > 1)
    return table.join(lookup_side(duplicates_df), check.column, "left_semi").select(
        table.columns
    )


def _count_nulls(
    table: DataFrame, checks: Sequence[ColumnCheck], count_fn: Callable
) -> DataFrame:
    null_conditions = {
        f"null_{check.column}": col(check.column).isNull() for check in checks
    }
    counts_df = count_fn(checks[0].table, table, {"rows": lit(True), **null_conditions})
    results = [
        _build_check_result(check, col("rows"), col(f"`null_{check.column}`"))
        for check in checks
    ]
    return counts_df.select(inline(array(*results)))


def _count_duplicates(table: DataFrame, check: ColumnCheck) -> DataFrame:
    counts_df = table.groupBy(col(check.column).alias("value")).agg(
        count("*").alias("rows")
    )
    duplicate_count = count_if(col("value").isNotNull() & (col("rows") > 1))
    result = _build_check_result(
        check, coalesce(F.sum("rows"), lit(0)), duplicate_count
    )
    return counts_df.agg(result.alias("outcome")).select("outcome.*")


def _build_check_result(
    check: ColumnCheck, rows_checked: Column, failures: Column
) -> Column:
    return struct(
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
        lit(str(check.kind)).alias("check_name"),
        rows_checked.alias("rows_checked"),
        failures.alias("failures"),
    )
