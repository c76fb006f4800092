"""Session anomaly scoring to detect bots, fraud and broken tagging.

The model is the empirical tail distribution of each signal (Li et al., "ECOD", 2022). A session's
surprisal on a signal is the negative log of the fraction of sessions at or above its level, and its
score is the sum of its surprisals. This needs neither labels nor tuning, and each score is reported
with its top contributing signal.
"""

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log2,
    when,
    xxhash64,
)

from footfall.functions.aggregates import any_row
from footfall.functions.dates import MINUTE, elapsed_micros
from footfall.functions.events import STANDARD_EVENT_NAMES, has_event_name
from footfall.marts.purchases import is_transaction
from footfall.marts.sessions import SESSION_KEY, filter_session_events

# Signals are quantized on a logarithmic scale with this many levels per doubling.
LEVELS_PER_DOUBLING = 4
# The level of the largest finite double. Infinity is clamped to it.
MAX_LEVEL = 1024 * LEVELS_PER_DOUBLING


def compute_session_signals(staged: DataFrame) -> DataFrame:
    """Compute anomaly signals per session. On every signal, a higher value is more suspicious."""

    def count_events(*names: str) -> Column:
        return count_if(has_event_name(*names))

    def has_multiple_values(column: str) -> Column:
        value_hash = when(col(column).isNotNull(), xxhash64(column))
        return coalesce(F.min(value_hash) != F.max(value_hash), lit(False))

    event_count = count("*")
    purchase_count = count_events("purchase")
    duration_minutes = (
        elapsed_micros(F.min("event_timestamp"), F.max("event_timestamp")) / MINUTE
    )
    was_engaged = any_row(col("engagement_time_msec") > 0)
    signals = {
        "events": event_count,
        "minutes": duration_minutes,
        "events_per_minute": event_count / greatest(duration_minutes, lit(1)),
        "unengaged_page_views": when(was_engaged, 0).otherwise(
            count_events("page_view")
        ),
        "searches": count_events("view_search_results"),
        "purchases": purchase_count,
        "revenue_usd": F.sum(when(is_transaction(), F.abs("revenue_usd")).otherwise(0)),
        "failed_payments": greatest(
            count_events("add_payment_info") - purchase_count, lit(0)
        ),
        "skipped_checkouts": greatest(
            purchase_count - count_events("begin_checkout"), lit(0)
        ),
        "incomplete_purchases": purchase_count - count_if(is_transaction()),
        "missing_or_extra_starts": F.abs(count_events("session_start") - 1),
        "unknown_events": event_count - count_events(*STANDARD_EVENT_NAMES),
        "changes_origin": (
            has_multiple_values("country") | has_multiple_values("device_category")
        ).cast("int"),
    }
    per_session = filter_session_events(staged).groupBy(*SESSION_KEY)
    return per_session.agg(*(signal.alias(name) for name, signal in signals.items()))


@dataclass(frozen=True)
class SessionNorms:
    """Per-signal surprisal tables indexed by level. The last entry covers all higher levels."""

    surprises: dict[str, list[float]]

    @classmethod
    def learn(cls, signals: DataFrame) -> "SessionNorms":
        """Fit the model to the output of `compute_session_signals`.

        Only a histogram of bounded size is collected to the driver.
        """
        signal_names = [name for name in signals.columns if name not in SESSION_KEY]
        levels = signals.select(
            *(_quantize_signal(name).alias(name) for name in signal_names)
        )
        counts = (
            levels.unpivot([], signal_names, "signal", "level")
            .groupBy("signal", "level")
            .count()
        )
        histograms: dict[str, Counter[int]] = defaultdict(Counter)
        for signal, level, session_count in counts.collect():
            histograms[signal][level] = session_count
        return cls(
            {name: _compute_tail_surprisals(histograms[name]) for name in signal_names}
        )

    def score(self, signals: DataFrame) -> DataFrame:
        """Add each session's `score` and its top contributing signal (null if the score is 0)."""
        surprisals = array(
            *(
                lit(table)[least(_quantize_signal(name), lit(len(table) - 1))]
                for name, table in self.surprises.items()
            )
        )
        max_surprisal = array_max("surprises")
        max_position = array_position("surprises", max_surprisal).cast("int")
        return signals.withColumn("surprises", surprisals).select(
            *SESSION_KEY,
            sum(col("surprises")[index] for index in range(len(self.surprises))).alias(
                "score"
            ),
            when(max_surprisal > 0, lit(list(self.surprises))[max_position - 1]).alias(
                "main_signal"
            ),
            *self.surprises,
        )


def _quantize_signal(signal: str) -> Column:
    level = ceil(log2(col(signal) + 1) * LEVELS_PER_DOUBLING)
    return least(level, lit(MAX_LEVEL)).cast("int")


def _compute_tail_surprisals(histogram: Counter[int]) -> list[float]:
    """Return the negative log tail probability of each level.

    A pseudocount of one above the highest level keeps the surprisal of unseen levels finite.
    """
    total = tail_count = histogram.total() + 1
    surprisals = []
    for level in range(max(histogram, default=0) + 2):
        surprisals.append(math.log(total / tail_count))
        tail_count -= histogram[level]
    return surprisals
