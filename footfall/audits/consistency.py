"""Cross-mart consistency checks. Marts are merged one at a time, so they can diverge."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, when

from footfall.audits.orders import REVENUE_TOLERANCE_USD
from footfall.functions.aggregates import any_row
from footfall.marts.catalog import DAILY_METRICS, FUNNEL, SESSIONS, TRANSACTIONS, Mart
from footfall.marts.daily import daily_metrics
from footfall.marts.sessions import SESSION_KEY

_DAILY_TOTALS = (
    "total_sessions",
    "bounced_sessions",
    "converting_sessions",
    "total_purchases",
    "total_revenue_usd",
    "total_items_purchased",
)


def inconsistencies(marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Count affected `keys` per mart, date and finding. Key comparisons are null-safe.

    * `repeated_key`: the mart contains a duplicate merge key.
    * `no_session`: a session in the funnel is missing from the sessions mart.
    * `purchase_differs`: the funnel and sessions marts disagree on whether a session purchased.
    * `stale_totals`: the daily metrics differ from those recomputed from sessions and transactions.
    """
    recomputed = daily_metrics(marts[SESSIONS], marts[TRANSACTIONS])
    findings = [
        *(_find_duplicate_keys(mart, df) for mart, df in marts.items()),
        _find_funnel_mismatches(marts[SESSIONS], marts[FUNNEL]),
        _find_stale_dates(marts[DAILY_METRICS], recomputed),
    ]
    per_date = reduce(DataFrame.unionByName, findings).groupBy(
        "mart", "event_date", "finding"
    )
    return per_date.agg(count("*").alias("keys"))


def _find_duplicate_keys(mart: Mart, df: DataFrame) -> DataFrame:
    return _build_findings(
        mart, df.groupBy(*mart.key).count(), when(col("count") > 1, "repeated_key")
    )


def _find_funnel_mismatches(sessions: DataFrame, funnel: DataFrame) -> DataFrame:
    combined = sessions.unionByName(funnel, allowMissingColumns=True)
    per_key = combined.groupBy(*SESSION_KEY).agg(
        bool_or("has_purchase").alias("bought"),
        any_row(col("step_purchase")).alias("took_step"),
    )
    has_purchase = col("bought")
    has_purchase_step = col("took_step")
    finding = when(has_purchase.isNull(), "no_session").when(
        has_purchase != has_purchase_step, "purchase_differs"
    )
    return _build_findings(FUNNEL, per_key, finding)


def _find_stale_dates(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    negated = recomputed.withColumns({metric: -col(metric) for metric in _DAILY_TOTALS})
    max_abs_diff = greatest(*(F.abs(F.sum(metric)) for metric in _DAILY_TOTALS))
    diffs = (
        stored.unionByName(negated).groupBy("event_date").agg(max_abs_diff.alias("gap"))
    )
    return _build_findings(
        DAILY_METRICS, diffs, when(col("gap") > REVENUE_TOLERANCE_USD, "stale_totals")
    )


def _build_findings(mart: Mart, keys: DataFrame, finding: Column) -> DataFrame:
    findings = keys.select(
        lit(mart.name).alias("mart"), "event_date", finding.alias("finding")
    )
    return findings.filter(col("finding").isNotNull())
