"""Reconstruct the data visible to past runs from the scheduler log and event arrival times.

To avoid joining every event to every run, each event is assigned to the first run that could read
it. The state at later runs is derived from running totals.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.dates import utc_date
from footfall.functions.events import has_event_name
from footfall.functions.nulls import all_not_null
from footfall.marts.purchases import is_transaction
from footfall.marts.sessions import SESSION_KEY
from footfall.marts.staging import filter_dated_events
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import lookup_side
from footfall.plans.merging import LOOKBACK_DAYS
from footfall.sources.scratch import materialize

METRIC_COLUMNS = (
    "total_sessions",
    "bounced_sessions",
    "total_purchases",
    "total_revenue_usd",
)


class _RunBounds(NamedTuple):
    """UTC dates of the first and last successful runs, and the last full refresh's start time."""

    first_day: date | None
    last_day: date | None
    last_refresh_micros: int | None


class RunHistory:
    """The successful runs in a scheduler log. Staged events must include `received_at`."""

    def __init__(self, job_runs: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> None:
        self._lookback_days = lookback_days
        self._runs = job_runs.filter(col("outcome") == "success").select(
            "run_id",
            "started_at",
            utc_date("started_at").alias("run_day"),
            coalesce("full_refresh", lit(False)).alias("full_refresh"),
        )
        last_refresh = F.max(when(col("full_refresh"), unix_micros("started_at")))
        bounds = _RunBounds(
            *self._runs.agg(F.min("run_day"), F.max("run_day"), last_refresh).first()
        )
        self._first_day = lit(bounds.first_day).cast("date")
        self._last_day = lit(bounds.last_day).cast("date")
        self._last_refresh = timestamp_micros(
            lit(bounds.last_refresh_micros).cast("long")
        )

    def lookback_misses(self, staged: DataFrame) -> DataFrame:
        """Count loaded, pending and missed events per date.

        An event outside the lookback window of the first run after its arrival is missed by all
        later daily runs too; only a full refresh loads it. `lookback_needed` is the lookback that
        would have covered every row.
        """
        events = self._with_first_run(filter_dated_events(staged))
        age_days = datediff(utc_date("first_run_at"), "event_date")
        is_refreshed = coalesce(col("received_at") <= self._last_refresh, lit(False))
        is_loaded = is_refreshed | (age_days <= self._lookback_days)
        missed_revenue = when(~is_loaded & is_transaction(), col("revenue_usd"))
        return events.groupBy("event_date").agg(
            count("*").alias("events"),
            count_if(is_loaded).alias("loaded_events"),
            count_if(age_days.isNull()).alias("pending_events"),
            count_if(~is_loaded).alias("missed_events"),
            sum_or_zero(missed_revenue).alias("missed_revenue_usd"),
            F.max(age_days).alias("lookback_needed"),
        )

    def replay(self, staged: DataFrame) -> DataFrame:
        """Compute daily metrics per run and covered date from the rows received by run start."""
        deltas = materialize(
            self._with_first_run(_compute_metric_deltas(filter_dated_events(staged)))
            .filter(all_not_null("first_run_at"))
            .groupBy("event_date", col("first_run_at").alias("started_at"))
            .agg(*(sum_or_zero(metric).alias(metric) for metric in METRIC_COLUMNS))
        )
        # In both windows, a partition has at most two rows per run.
        cumulative_window = Window.partitionBy("event_date").orderBy("started_at")
        run_window = Window.partitionBy("event_date").orderBy("started_at", "run_id")
        snapshots = (
            deltas.unionByName(self._coverage(deltas), allowMissingColumns=True)
            .withColumns(
                {
                    metric: F.sum(metric).over(cumulative_window)
                    for metric in METRIC_COLUMNS
                }
            )
            .filter(all_not_null("run_id") & (col("total_sessions") > 0))
        )
        sessions_added = col("total_sessions") - lag("total_sessions").over(run_window)
        return snapshots.select(
            "run_id",
            "event_date",
            *METRIC_COLUMNS,
            sessions_added.alias("sessions_added")
        )

    def _with_first_run(self, df: DataFrame) -> DataFrame:
        """Add `first_run_at`, the earliest run start at or after `received_at`, or null if none.

        The lookup is an equi-join against a calendar that lists each day's run start times plus
        the first start time after that day.
        """
        day_window = Window.orderBy("run_day")
        run_days = self._runs.groupBy("run_day").agg(
            collect_set("started_at").alias("starts")
        )
        day_after_previous = coalesce(
            date_add(lag("run_day").over(day_window), 1), "run_day"
        )
        calendar = run_days.select(
            sequence(day_after_previous, "run_day").alias("days"),
            array_append("starts", lead(array_min("starts")).over(day_window)).alias(
                "starts"
            ),
        ).select(explode("days").alias("lookup_day"), "starts")

        later_starts = F.filter("starts", lambda start: start >= col("received_at"))
        return (
            df.withColumn(
                "lookup_day", greatest(utc_date("received_at"), self._first_day)
            )
            .join(lookup_side(calendar), "lookup_day", "left")
            .select(*df.columns, array_min(later_starts).alias("first_run_at"))
        )

    def _coverage(self, deltas: DataFrame) -> DataFrame:
        """Return the runs covering each event date, from the first run day with data for it."""
        lookback_end = date_add("event_date", self._lookback_days)
        first_run_days = deltas.groupBy("event_date").agg(
            utc_date(F.min("started_at")).alias("first")
        )
        end_date = greatest(
            least(lookback_end, self._last_day), utc_date(self._last_refresh)
        )
        candidate_days = first_run_days.filter(col("first") <= end_date).select(
            "event_date", explode(sequence("first", end_date)).alias("run_day")
        )
        covers_date = col("full_refresh") | (col("run_day") <= lookback_end)
        covering_runs = candidate_days.join(self._runs, "run_day").filter(covers_date)
        return covering_runs.select("event_date", "started_at", "run_id")


def _compute_metric_deltas(events: DataFrame) -> DataFrame:
    """Return the daily metric deltas caused by each delivery.

    A session counts as a bounce until its first event other than `session_start` arrives. An order
    id is counted once, on its first delivery, but every delivery adds its revenue.
    """
    received_at = col("received_at")
    session_arrivals = (
        filter_not_null(events, "ga_session_id")
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(received_at).alias("seen_at"),
            F.min(when(~has_event_name("session_start"), received_at)).alias(
                "continued_at"
            ),
        )
    )
    session_deltas = session_arrivals.select(
        "event_date",
        inline(
            array(
                _build_session_delta("seen_at", 1, 1),
                _build_session_delta("continued_at", 0, -1),
            )
        ),
    ).filter(received_at.isNotNull())

    sales = events.filter(is_transaction())
    sales = materialize(
        sales.select("event_date", "transaction_id", received_at, "revenue_usd")
    )
    order_deltas = sales.groupBy("event_date", "transaction_id").agg(
        F.min(received_at).alias("received_at"), lit(1).alias("total_purchases")
    )
    revenue_deltas = sales.select(
        "event_date", received_at, col("revenue_usd").alias("total_revenue_usd")
    )
    sales_deltas = order_deltas.drop("transaction_id").unionByName(
        revenue_deltas, allowMissingColumns=True
    )
    return session_deltas.unionByName(sales_deltas, allowMissingColumns=True)


def _build_session_delta(
    timestamp_column: str, session_delta: int, bounce_delta: int
) -> Column:
    return struct(
        col(timestamp_column).alias("received_at"),
        lit(session_delta).alias("total_sessions"),
        lit(bounce_delta).alias("bounced_sessions"),
    )
