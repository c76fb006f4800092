"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    date_from_unix_date,
    format_string,
    lit,
    raise_error,
    timestamp_micros,
    trunc,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)

# Durations in microseconds, the unit of the export's event timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A faulty clock can send any 64-bit timestamp, so overflowing results are clamped to these bounds.
_LEAST, _GREATEST = -(2**63), 2**63 - 1


def parse_event_date(text: Column, strict: bool = False) -> Column:
    """Parse a valid yyyyMMdd date of exactly eight digits.

    Any other string returns null or, with `strict`, fails the job. Null input always returns null.
    """
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    parsed = when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_text.try_cast("date"))
    if not strict:
        return parsed
    parse_error = raise_error(format_string("Unreadable event_date: '%s'", text))
    return coalesce(parsed, when(text.isNotNull(), parse_error))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def time_slot(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    micros = unix_micros(timestamp)
    return call_function("div", micros, lit(width_micros)) - (
        micros % width_micros < 0
    ).cast("long")


def slot_start(slot: Column, width_micros: int) -> Column:
    """Return the start timestamp of the fixed-width bucket with index `slot`."""
    return timestamp_micros(
        _clamp_on_overflow(try_multiply(slot, lit(width_micros)), slot, _LEAST)
    )


def subtract_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Subtract microseconds from a timestamp."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        _clamp_on_overflow(
            try_subtract(epoch_micros, lit(micros)), epoch_micros, _LEAST
        )
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed between `start` and a later `end`."""
    start = unix_micros(start)
    end = unix_micros(end)
    return _clamp_on_overflow(try_subtract(end, start), end > start, _GREATEST)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def _clamp_on_overflow(result: Column, input_value: Column, bound: int) -> Column:
    return coalesce(result, when(input_value.isNotNull(), bound))
