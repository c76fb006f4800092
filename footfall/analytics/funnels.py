"""Drop-off rates and step timings for the purchase funnel."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    count_if,
    get,
    greatest,
    inline,
    lit,
    size,
    struct,
    try_divide,
    unix_micros,
    when,
)

from footfall.functions.dates import SECOND
from footfall.functions.events import FUNNEL_STEPS, has_event_name, step_order
from footfall.marts.sessions import (
    SESSION_KEY,
    STEP_COLUMNS,
    filter_session_events,
    session_rollup,
)
from footfall.operators.joins import with_group_aggregates
from footfall.operators.traces import collect_traces
from footfall.sources.scratch import materialize

# Sessions with more funnel events than this are matched with joins instead of in a single array.
MAX_TRACE_LENGTH = 20_000


def compute_dropoff_by_device(staged_events: DataFrame) -> DataFrame:
    """Count sessions per device and funnel step, and how many also reached the next step.

    The session rollup contains both the step flags and the device, which avoids joining marts.
    """
    rollup = session_rollup(staged_events, dimensions=["device_category"])
    funnel_sessions = rollup.filter(greatest(*STEP_COLUMNS))
    step_flags = [col(column) for column in STEP_COLUMNS]
    continued_counts = [
        count_if(flag & next_flag)
        for flag, next_flag in zip(step_flags, step_flags[1:])
    ]
    steps = [
        _build_step_struct(index, sessions=count_if(step_flags[index]), continued=count)
        for index, count in enumerate([*continued_counts, lit(None).cast("long")])
    ]
    per_device = funnel_sessions.groupBy("device_category").agg(
        array(*steps).alias("steps")
    )
    return per_device.select("device_category", inline("steps")).withColumn(
        "dropoff_rate", try_divide(col("sessions") - col("continued"), "sessions")
    )


def funnel_in_order(
    staged_events: DataFrame, longest_trace: int = MAX_TRACE_LENGTH
) -> DataFrame:
    """Count daily sessions reaching each step in order, with the mean time since the first step."""
    events = filter_session_events(
        staged_events.filter(has_event_name(*FUNNEL_STEPS))
    ).select(
        *SESSION_KEY,
        col("event_timestamp").alias("time"),
        step_order(col("event_name")).alias("step"),
    )
    traces = collect_traces(
        materialize(events), SESSION_KEY, _match_funnel_steps_with_joins, longest_trace
    )
    step_times = traces.select(
        "event_date", _match_funnel_steps(col("trace"))["time"].alias("at")
    )

    def seconds_to_step(index: int) -> Column:
        return (unix_micros(get("at", index)) - unix_micros(get("at", 0))) / SECOND

    steps = [
        _build_step_struct(
            index,
            sessions=F.count(seconds_to_step(index)),
            avg_seconds=avg(seconds_to_step(index)),
        )
        for index in range(len(FUNNEL_STEPS))
    ]
    per_date = step_times.groupBy("event_date").agg(array(*steps).alias("steps"))
    return per_date.filter(col("steps")[0]["sessions"] > 0).select(
        "event_date", inline("steps")
    )


def _match_funnel_steps(trace: Column) -> Column:
    """Return the earliest events in a trace that match the funnel steps in order."""

    def append_if_next_step(matched: Column, event: Column) -> Column:
        is_next_step = event["step"] == size(matched) + 1
        return when(is_next_step, array_append(matched, event)).otherwise(matched)

    return aggregate(trace, F.slice(trace, 1, 0), append_if_next_step)


def _match_funnel_steps_with_joins(events: DataFrame) -> DataFrame:
    """Match the same events as `_match_funnel_steps` for any session size, one pass per step."""
    time, step = col("time"), col("step")

    def get_earliest_events(candidates: DataFrame) -> DataFrame:
        return materialize(
            candidates.groupBy(*SESSION_KEY, step).agg(F.min(time).alias("time"))
        )

    matched_steps = [get_earliest_events(events.filter(step == 1))]
    for step_number in range(2, len(FUNNEL_STEPS) + 1):
        combined = matched_steps[-1].unionByName(events.filter(step == step_number))
        prev_step_time = F.min(when(step < step_number, time))
        with_prev_time = with_group_aggregates(
            combined, SESSION_KEY, "time", ready_at=prev_step_time
        )
        matched_steps.append(
            get_earliest_events(
                with_prev_time.filter((step == step_number) & (time >= col("ready_at")))
            )
        )
    return reduce(DataFrame.unionByName, matched_steps)


def _build_step_struct(index: int, **metrics: Column) -> Column:
    return struct(
        lit(FUNNEL_STEPS[index]).alias("funnel_step"),
        lit(index + 1).alias("step_order"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
