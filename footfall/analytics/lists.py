"""Click-through and purchase metrics by product list position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    posexplode,
    struct,
    when,
)

from footfall.functions.dates import MINUTE, time_slot
from footfall.functions.events import has_event_name, strip_query_and_fragment
from footfall.functions.nulls import all_not_null, nulls_last
from footfall.marts.sessions import VISIT_KEY, filter_visit_events
from footfall.operators.joins import join_skewed
from footfall.operators.ordered import SlicedWindow
from footfall.sources.scratch import materialize

_SESSION_ITEM_KEY = [*VISIT_KEY, "item_id"]
_POSITION_KEY = ("page", "list_position")


def build_position_report(staged_events: DataFrame) -> DataFrame:
    """Count impressions, clicks and post-click purchases per page and list position.

    A click is attributed to the item's latest impression in the session. If the item has several
    impressions with the same timestamp, the click goes to the topmost list position.
    """
    is_impression = has_event_name("view_item_list")
    events = filter_visit_events(
        staged_events.filter(
            has_event_name("view_item_list", "select_item", "purchase")
        )
    )
    item_events = materialize(
        events.select("*", posexplode("items.item_id").alias("index", "item_id"))
        .filter(all_not_null("item_id"))
        .select(
            *_SESSION_ITEM_KEY,
            "event_name",
            "event_timestamp",
            when(is_impression, strip_query_and_fragment("page_location")).alias(
                "page"
            ),
            when(is_impression, col("index") + 1).alias("list_position"),
        )
        .distinct()
    )
    purchases = item_events.filter(has_event_name("purchase")).groupBy(
        _SESSION_ITEM_KEY
    )
    last_purchases = purchases.agg(F.max("event_timestamp").alias("bought_at"))
    clicks = join_skewed(
        _get_clicked_impressions(item_events),
        last_purchases,
        _SESSION_ITEM_KEY,
        "left",
        "clicked_at",
    )
    combined = item_events.filter(is_impression).unionByName(
        clicks, allowMissingColumns=True
    )
    position_metrics = combined.groupBy(*_POSITION_KEY).agg(
        count_if(is_impression).alias("impressions"),
        count("clicked_at").alias("clicked"),
        count_if(col("bought_at") >= col("clicked_at")).alias("bought"),
    )
    return position_metrics.withColumn(
        "click_rate", col("clicked") / col("impressions")
    )


def _get_clicked_impressions(item_events: DataFrame) -> DataFrame:
    """Return impressions clicked before the item's next impression, with the first click time."""
    time = col("event_timestamp")
    placement = when(
        has_event_name("view_item_list"), struct("list_position", *nulls_last("page"))
    )
    timeline = materialize(
        item_events.filter(~has_event_name("purchase"))
        .groupBy(*_SESSION_ITEM_KEY, time)
        .agg(
            F.min(placement).alias("place"),
            bool_or(has_event_name("select_item")).alias("has_click"),
        )
    )
    is_impression = all_not_null("place")
    session_item_window = SlicedWindow(
        _SESSION_ITEM_KEY, time_slot(time, 10 * MINUTE), [time]
    )
    with_click_times = timeline.withColumn(
        "moment", struct(when(~is_impression, time).alias("bare_click"))
    )
    clicked_at = when(col("has_click"), time).otherwise(col("next.bare_click"))
    return (
        session_item_window.next_value(with_click_times, "moment", "next")
        .filter(is_impression & clicked_at.isNotNull())
        .select(
            *_SESSION_ITEM_KEY,
            "place.page",
            "place.list_position",
            clicked_at.alias("clicked_at"),
        )
    )
