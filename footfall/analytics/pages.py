"""Page performance and page-to-page navigation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from footfall.functions.aggregates import any_row
from footfall.functions.dates import MINUTE, time_slot
from footfall.functions.events import has_event_name, strip_query_and_fragment
from footfall.functions.nulls import all_not_null
from footfall.marts.sessions import VISIT_KEY, filter_visit_events
from footfall.operators.filters import with_pushdown_barrier, filter_not_null
from footfall.operators.joins import with_group_aggregates
from footfall.operators.ordered import SlicedWindow
from footfall.sources.scratch import materialize


def page_views(staged: DataFrame) -> DataFrame:
    """Return the page view events with a non-null `page_location`."""
    return filter_not_null(staged.filter(has_event_name("page_view")), "page_location")


def build_page_report(staged: DataFrame) -> DataFrame:
    """Count views, visitors, entrances, exits and converting entrances per page."""
    # Keep purchases as rows with a null page to avoid a second scan and a join.
    page = when(has_event_name("page_view"), strip_query_and_fragment("page_location"))
    events = staged.filter(has_event_name("page_view", "purchase")).withColumn(
        "page", page
    )
    is_view = all_not_null("page")
    session_pages = materialize(
        with_pushdown_barrier(events, "page")
        .filter(is_view | has_event_name("purchase"))
        .groupBy(*VISIT_KEY, "page")
        .agg(
            count("*").alias("views"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
    )
    page_traffic = (
        session_pages.filter(is_view)
        .groupBy("page")
        .agg(
            F.sum("views").alias("views"),
            count_distinct("user_pseudo_id").alias("visitors"),
        )
    )
    sessions = (
        session_pages.filter(all_not_null(*VISIT_KEY))
        .groupBy(*VISIT_KEY)
        .agg(
            F.min(when(is_view, struct("first_at", "page")))["page"].alias("entrance"),
            F.max(when(is_view, struct("last_at", "page")))["page"].alias("exit"),
            any_row(~is_view).alias("converts"),
        )
    )
    is_entrance = col("end") == "entrance"
    entrance_exit_counts = (
        sessions.unpivot("converts", ["entrance", "exit"], "end", "page")
        .groupBy("page")
        .agg(
            count_if(is_entrance).alias("entrances"),
            count_if(~is_entrance).alias("exits"),
            count_if(is_entrance & col("converts")).alias("converting_entrances"),
        )
    )
    return page_traffic.join(entrance_exit_counts, "page", "left").fillna(0)


def count_page_transitions(staged: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions. A null `to_page` marks a site exit."""
    views = filter_visit_events(page_views(staged)).select(
        *VISIT_KEY,
        "event_timestamp",
        strip_query_and_fragment("page_location").alias("from_page")
    )
    session_window = SlicedWindow(
        VISIT_KEY,
        time_slot("event_timestamp", 10 * MINUTE),
        ["event_timestamp", "from_page"],
    )
    transitions = materialize(
        session_window.next_value(views.distinct(), "from_page", "to_page")
        .groupBy("from_page", "to_page")
        .agg(
            count("*").alias("transitions"),
            count_distinct(*VISIT_KEY).alias("sessions"),
        )
    )
    totals = with_group_aggregates(
        transitions, ["from_page"], "to_page", leaving=F.sum("transitions")
    )
    return totals.withColumn("share", col("transitions") / col("leaving")).drop(
        "leaving"
    )
