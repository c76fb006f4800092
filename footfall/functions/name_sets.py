"""Event name sets encoded as integer bitmasks, which are far cheaper to merge than string sets.

Each standard name has its own bit. All other names share bit 0, and a null name sets no bit.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
)

from footfall.functions.events import STANDARD_EVENT_NAMES


def collect_name_set() -> Column:
    """Aggregate a group's event names into a bitmask. Bitmasks are merged with `bit_or`."""
    bit_index = array_position(lit(list(STANDARD_EVENT_NAMES)), col("event_name")).cast(
        "int"
    )
    return coalesce(bit_or(call_function("shiftleft", lit(1), bit_index)), lit(0))


def holds(bitmask: Column, name: str) -> Column:
    """Return whether the bitmask contains the given standard event name."""
    return bitmask.bitwiseAND(_name_bitmask(name)) != 0


def contains_only(bitmask: Column, name: str) -> Column:
    """Return whether the bitmask is empty or contains only the given standard event name."""
    return bitmask.bitwiseAND(~_name_bitmask(name)) == 0


def count_standard_names(bitmask: Column) -> Column:
    """Count the standard event names in the bitmask."""
    return bit_count(shiftright(bitmask, 1))


def _name_bitmask(name: str) -> int:
    return 2 << STANDARD_EVENT_NAMES.index(name)
