"""Data quality checks that run after every pipeline run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when

from footfall.marts.catalog import Mart
from footfall.operators.checks import CheckKind, ColumnCheck, failing_rows, run_checks
from footfall.sources.parquet import overwrite_table
from footfall.sources.totals import count_with_cache

CHECKS = (
    ColumnCheck("staging", "event_date", CheckKind.NOT_NULL),
    ColumnCheck("staging", "event_name", CheckKind.NOT_NULL),
    ColumnCheck("sessions", "event_date", CheckKind.NOT_NULL),
    ColumnCheck("sessions", "ga_session_id", CheckKind.NOT_NULL),
    ColumnCheck("transactions", "transaction_id", CheckKind.NOT_NULL),
    ColumnCheck("transactions", "revenue_usd", CheckKind.NOT_NULL),
    ColumnCheck("purchased_items", "item_name", CheckKind.NOT_NULL),
    ColumnCheck("funnel", "event_date", CheckKind.NOT_NULL),
    ColumnCheck("daily_metrics", "event_date", CheckKind.NOT_NULL),
    ColumnCheck("daily_metrics", "event_date", CheckKind.UNIQUE),
)

# Columns used, along with the date, to trace a failing row back to its source events.
TRACE_COLUMNS = ("user_pseudo_id", "ga_session_id", "transaction_id")


def check_tables(
    staged: DataFrame, marts: Mapping[Mart, DataFrame], target: str
) -> DataFrame:
    """Run all checks on staging and the marts, and return the stored results.

    Writes the results to `check_results` and the overall status to `check_status`.
    """
    return _store_results(run_checks(_tables_by_name(staged, marts), CHECKS), target)


def check_files(
    staged: DataFrame, marts: Mapping[Mart, DataFrame], target: str
) -> DataFrame:
    """Like `check_tables` for file-backed tables, but scan only new dates and shards."""

    def count_cached(
        name: str, df: DataFrame, conditions: Mapping[str, Column]
    ) -> DataFrame:
        return count_with_cache(
            df, conditions, f"{target}/_counts/checks_of_{name}.json"
        )

    return _store_results(
        run_checks(_tables_by_name(staged, marts), CHECKS, count_cached), target
    )


def failed_checks(results: DataFrame) -> list[str]:
    """Return the failed checks, formatted like `not_null(sessions.event_date)`."""
    failed = results.filter(~col("passed")).collect()
    return sorted(
        f"{row.check_name}({row.table_name}.{row.column_name})" for row in failed
    )


def trace_failures(staged: DataFrame, marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Count each check's failing rows by date string, visitor, session and transaction."""
    tables = _tables_by_name(staged, marts)

    def trace_check(check: ColumnCheck) -> DataFrame:
        failing_df = failing_rows(tables[check.table], check)
        return failing_df.select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            lit(str(check.kind)).alias("check_name"),
            col("event_date").cast("string"),
            *(name for name in TRACE_COLUMNS if name in failing_df.columns),
        )

    failures = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(trace_check, CHECKS),
    )
    return failures.groupBy(failures.columns).agg(count("*").alias("failing_rows"))


def _store_results(results: DataFrame, target: str) -> DataFrame:
    results = overwrite_table(results.coalesce(1), f"{target}/check_results")
    status_df = results.agg(
        when(bool_and("passed"), "pass").otherwise("fail").alias("status"),
        count("*").alias("checks"),
        count_if(~col("passed")).alias("failed_checks"),
    )
    overwrite_table(status_df, f"{target}/check_status")
    return results


def _tables_by_name(
    staged: DataFrame, marts: Mapping[Mart, DataFrame]
) -> dict[str, DataFrame]:
    return {"staging": staged, **{mart.name: df for mart, df in marts.items()}}
