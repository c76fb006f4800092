"""Read-only audits of the marts stored in a target directory."""

from collections.abc import Iterator, Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from footfall.audits.merges import find_merge_key_violations, union_with_source_flag
from footfall.marts.catalog import DAILY_METRICS, EVENT_MARTS, MARTS, Mart, MartStore
from footfall.operators.checks import CheckKind, failing_rows
from footfall.plans.merging import lookback_start
from footfall.plans.quality import CHECKS
from footfall.plans.refresh import build_all_rows
from footfall.sources.export import filter_date_range, read_export

# Floating-point sums depend on summation order, so allow this relative difference.
RELATIVE_TOLERANCE = 1e-9


def audit_marts(
    spark: SparkSession,
    target: str,
    export_path: str,
    as_of: date,
    comparison_start: date,
) -> DataFrame:
    """Run three audits and count the `cases` per `audit`, mart, date and `finding`.

    * `column_checks`: failures of the declared checks, across all dates.
    * `merge_keys`: keys that a run on `as_of` over this export would reject or leave duplicated.
    * `drift`: keys from `comparison_start` onward that a rebuild from this export would change.
    """
    stored = MartStore(spark, target).read_all()
    since = lookback_start(as_of)
    rebuilt = build_all_rows(
        filter_date_range(read_export(spark, export_path), min(since, comparison_start))
    )

    def get_stored_and_rebuilt(mart: Mart, start_date: date) -> list[DataFrame]:
        return [
            marts[mart].filter(col("event_date") >= start_date)
            for marts in (stored, rebuilt)
        ]

    findings = list(_iter_check_failures(stored))
    for mart in EVENT_MARTS:
        findings.append(
            _label_findings(
                "merge_keys",
                mart,
                find_merge_key_violations(mart, *get_stored_and_rebuilt(mart, since)),
            )
        )
    for mart in MARTS:
        findings.append(
            _label_findings(
                "drift",
                mart,
                _detect_drift(mart, *get_stored_and_rebuilt(mart, comparison_start)),
            )
        )
    return (
        reduce(DataFrame.union, findings)
        .groupBy(findings[0].columns)
        .agg(count("*").alias("cases"))
    )


def _iter_check_failures(stored: Mapping[Mart, DataFrame]) -> Iterator[DataFrame]:
    for mart, df in stored.items():
        for check in (check for check in CHECKS if check.table == mart.name):
            failures = failing_rows(df, check).withColumn(
                "finding", lit(str(check.kind))
            )
            if check.kind is CheckKind.UNIQUE:
                failures = failures.dropDuplicates([check.column])
            yield _label_findings("column_checks", mart, failures)


def _detect_drift(mart: Mart, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return each key with its `finding`: `missing`, `withdrawn`, `repeated`, `stale` or null."""
    is_stored = col("is_stored")
    versions = union_with_source_flag(stored, rebuilt).groupBy(stored.columns)
    version_counts = versions.agg(
        count_if(is_stored).alias("old"), count_if(~is_stored).alias("new")
    )
    is_stale = bool_or(col("old") != col("new"))
    if mart is DAILY_METRICS:
        is_stale = reduce(
            or_, (_values_differ(name, dtype) for name, dtype in stored.dtypes)
        )
    stored_count = F.sum("old")
    rebuilt_count = F.sum("new")
    finding = (
        when(stored_count == 0, "missing")
        .when(rebuilt_count == 0, "withdrawn")
        .when(stored_count > rebuilt_count, "repeated")
    )
    return version_counts.groupBy(*mart.key).agg(
        finding.when(is_stale, "stale").alias("finding")
    )


def _values_differ(column: str, dtype: str) -> Column:
    min_value = F.min(column)
    max_value = F.max(column)
    differs = min_value != max_value
    if dtype == "double":
        differs &= max_value - min_value >= RELATIVE_TOLERANCE * F.max(F.abs(column))
    return differs | ~count(column).isin(0, count("*"))


def _label_findings(audit: str, mart: Mart, df: DataFrame) -> DataFrame:
    labels = lit(audit).alias("audit"), lit(mart.name).alias("mart")
    return df.filter(col("finding").isNotNull()).select(
        *labels, "event_date", "finding"
    )
