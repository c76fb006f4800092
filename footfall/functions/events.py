"""The shop's event names and related column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, substring_index

# The seven shopping steps, in funnel order.
FUNNEL_STEPS = (
    "session_start",
    "view_item",
    "select_item",
    "add_to_cart",
    "begin_checkout",
    "add_payment_info",
    "purchase",
)

# These names cover nearly all events. Other names do occur, and the marts count them the same way.
STANDARD_EVENT_NAMES = (
    *FUNNEL_STEPS,
    "first_visit",
    "page_view",
    "scroll",
    "user_engagement",
    "view_search_results",
    "view_item_list",
    "remove_from_cart",
    "refund",
)

# Values the shop sends as transaction_id when it has no order id.
PLACEHOLDER_ORDER_IDS = ("", "(not set)")


def has_event_name(*names: str) -> Column:
    """Return whether event_name exactly matches one of `names`."""
    return col("event_name").isin(*names)


def has_real_order_id() -> Column:
    """Return whether transaction_id is an order id rather than a placeholder."""
    return ~col("transaction_id").isin(*PLACEHOLDER_ORDER_IDS)


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def step_order(event_name: Column) -> Column:
    """Return the 1-based funnel position of an event name, or 0 if it is not a funnel step."""
    return array_position(lit(list(FUNNEL_STEPS)), event_name).cast("int")
