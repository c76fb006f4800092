"""Frequent sequential pattern mining over session events."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    element_at,
    explode,
    get,
    lit,
    reverse,
    size,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from footfall.functions.nulls import all_not_null
from footfall.marts.sessions import VISIT_KEY, filter_visit_events
from footfall.operators.joins import lookup_side, with_group_aggregates
from footfall.operators.partitions import repartition_for_compute
from footfall.operators.traces import collect_traces
from footfall.sources.scratch import materialize

MIN_SUPPORT = 0.05
STEP_COLUMNS = ("step_1", "step_2", "step_3", "step_4")

# Sessions with more events than this are first pruned to the events needed for matching.
MAX_TRACE_LENGTH = 1000


def frequent_sequences(
    staged: DataFrame,
    min_support: float = MIN_SUPPORT,
    longest_trace: int = MAX_TRACE_LENGTH,
) -> DataFrame:
    """Find sequences of two to four event names that occur in at least `min_support` of sessions.

    A session contains a sequence if those events occur at strictly increasing timestamps. Every
    subsequence of a frequent sequence is also frequent, so infrequent names are dropped up front.
    """
    if min_support <= 0:
        raise ValueError("The support must be positive")
    named_events = filter_visit_events(staged.filter(all_not_null("event_name")))
    time = unix_micros("event_timestamp").alias("time")
    events = materialize(named_events.select(*VISIT_KEY, time, "event_name"))
    total_sessions = events.select(*VISIT_KEY).distinct().count()
    frequent_names = _find_frequent_event_names(events, total_sessions, min_support)

    vocabulary = lit(frequent_names).cast("array<string>")
    code = array_position(vocabulary, col("event_name")).cast("int") - 1
    encoded = events.select(*VISIT_KEY, "time", code.alias("step")).filter(
        col("step") >= 0
    )
    prune = partial(_prune_session_events, codes=range(len(frequent_names)))
    trace_counts = materialize(
        _group_identical_traces(
            collect_traces(encoded, VISIT_KEY, prune, longest_trace)
        )
    )
    sequences = _grow_frequent_sequences(trace_counts, total_sessions, min_support)
    return sequences.withColumns({step: get(vocabulary, step) for step in STEP_COLUMNS})


def _filter_by_support(
    counts: DataFrame, total_sessions: int, min_support: float
) -> DataFrame:
    with_support = counts.withColumn("support", col("sessions") / total_sessions)
    return with_support.filter(col("support") >= min_support)


def _find_frequent_event_names(
    events: DataFrame, total_sessions: int, min_support: float
) -> list[str]:
    """Collect the event names that meet `min_support`.

    The result size is at most the average number of distinct names per session / `min_support`.
    """
    counts = events.groupBy("event_name").agg(
        count_distinct(*VISIT_KEY).alias("sessions")
    )
    frequent = _filter_by_support(counts, total_sessions, min_support)
    return sorted(row.event_name for row in frequent.collect())


def _grow_frequent_sequences(
    trace_counts: DataFrame, total_sessions: int, min_support: float
) -> DataFrame:
    """Grow sequences one event at a time, extending only the frequent prefixes."""
    matches = _extend_matches(
        trace_counts.withColumn("consumed", lit(0)), STEP_COLUMNS[0]
    )
    frequent_dfs = []
    for length, step in enumerate(STEP_COLUMNS[1:], start=2):
        prefix_cols = list(STEP_COLUMNS[:length])
        matches = _extend_matches(matches, step)
        counts = matches.groupBy(prefix_cols).agg(F.sum("sessions").alias("sessions"))
        frequent_dfs.append(
            lookup_side(_filter_by_support(counts, total_sessions, min_support))
        )
        matches = matches.join(frequent_dfs[-1], prefix_cols, "left_semi")
    sequences = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), frequent_dfs
    )
    return sequences.select(*STEP_COLUMNS, "sessions", "support")


def _group_identical_traces(traces: DataFrame) -> DataFrame:
    """Group and count sessions with the same `names` and the same timestamp ties.

    For each event, `through` holds the number of events at or before its timestamp.
    """
    reversed_times = col("times_backwards")
    cumulative_counts = transform(
        "trace.time",
        lambda time: size(reversed_times)
        + 1
        - array_position(reversed_times, time).cast("int"),
    )
    grouped = traces.withColumn("times_backwards", reverse("trace.time")).groupBy(
        col("trace.step").alias("names"), cumulative_counts.alias("through")
    )
    return repartition_for_compute(
        grouped.agg(count("*").alias("sessions")), "names", "through"
    )


def _extend_matches(matches: DataFrame, step_col: str) -> DataFrame:
    """Extend each earliest match with the first occurrence of every event name in its suffix."""
    suffix = F.slice("names", col("consumed") + 1, size("names"))
    position = col("consumed") + array_position(suffix, col(step_col)).cast("int")
    extended = matches.withColumn(step_col, explode(array_distinct(suffix)))
    return extended.withColumn("consumed", element_at("through", position))


def _prune_session_events(events: DataFrame, codes: range) -> DataFrame:
    """Prune each session's events while preserving all its sequences of up to four names.

    Any match can be shifted so that its first two events are as early and its last two as late as
    possible. The first and last occurrences of each name split a session into segments, and each
    event in the shifted match is the first or last occurrence of its name in some segment.
    """
    time, step = col("time"), col("step")
    bounds = [
        agg_fn(when(step == code, time)) for code in codes for agg_fn in (F.min, F.max)
    ]
    with_bounds = with_group_aggregates(events, VISIT_KEY, "time", ends=array(*bounds))
    signs = (F.sign(time - col("ends")[index]) for index in range(len(bounds)))
    segment = sum(zeroifnull(sign) for sign in signs)
    min_max_times = array(F.min(time), F.max(time)).alias("times")
    per_segment = with_bounds.groupBy(*VISIT_KEY, step, segment).agg(min_max_times)
    return per_segment.select(
        *VISIT_KEY, explode(array_distinct("times")).alias("time"), step
    )
