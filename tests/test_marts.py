from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from footfall.audits.consistency import inconsistencies
from footfall.marts.catalog import DAILY_METRICS, EVENT_MARTS, SESSIONS
from footfall.marts.daily import daily_metrics_from_events
from footfall.marts.purchases import orders, purchased_items, transactions
from footfall.marts.sessions import funnel, sessions
from footfall.reports import figures
from tests.compare import assert_rows_equal
from tests.shop import MARCH_1, NOON, after, event, item, purchase, create_staged_df

MARCH_2 = date(2024, 3, 2)


def build_all_marts(spark, events):
    staged_df = create_staged_df(spark, events)
    event_marts = {mart: mart.build(staged_df) for mart in EVENT_MARTS}
    return {**event_marts, DAILY_METRICS: daily_metrics_from_events(staged_df)}


def test_marts_match_declared_schemas(spark):
    for mart, df in build_all_marts(spark, []).items():
        assert (
            df.schema.simpleString() == StructType.fromDDL(mart.columns).simpleString()
        )


def test_marts_are_consistent_unless_built_from_different_events(spark):
    marts = build_all_marts(
        spark, [purchase("T1"), event("view_item", session=2, event_date=None)]
    )
    assert_rows_equal(inconsistencies(marts), [])
    marts[SESSIONS] = sessions(create_staged_df(spark, [event()]))
    assert_rows_equal(
        inconsistencies(marts),
        [
            ("funnel", MARCH_1, "purchase_differs", 1),
            ("funnel", None, "no_session", 1),
            ("daily_metrics", MARCH_1, "stale_totals", 1),
            ("daily_metrics", None, "stale_totals", 1),
        ],
    )


def test_session_with_only_start_or_unnamed_events_is_bounced(spark):
    event_names = {
        1: ["session_start"] * 2,
        2: [None],
        3: ["page_view"],
        4: ["session_start", "Odd"],
    }
    events = [
        event(name, session=session_id)
        for session_id, names in event_names.items()
        for name in names
    ]
    actual_df = sessions(create_staged_df(spark, events))
    assert_rows_equal(
        actual_df.select(
            "ga_session_id", "is_bounced", "unique_event_types", "total_events"
        ),
        [(1, True, 1, 2), (2, True, 0, 1), (3, False, 1, 1), (4, False, 2, 2)],
    )


def test_custom_event_name_counts_once_when_dimensions_change(spark):
    events = [
        event("Odd", geo={"country": "Chad"}, device={"category": "tablet"}),
        event("Odd", geo={"country": "Peru"}, device={"category": "mobile"}),
    ]
    actual_df = sessions(create_staged_df(spark, events))
    columns = ["unique_event_types", "total_events", "country", "device_category"]
    assert_rows_equal(actual_df.select(columns), [(1, 2, "Peru", "tablet")])


def test_sessions_split_at_midnight_and_group_invalid_dates_as_null(spark):
    events = [
        event(),
        event(at=after(hours=12)),
        event(event_date=""),
        event(event_date=None),
    ]
    actual_df = sessions(create_staged_df(spark, events)).select(
        "event_date", "total_events"
    )
    assert_rows_equal(actual_df, [(MARCH_1, 1), (MARCH_2, 1), (None, 2)])


def test_strict_build_fails_on_invalid_date(spark):
    with pytest.raises(PySparkException, match="Unreadable event_date: '20240230'"):
        sessions(
            create_staged_df(spark, [event(event_date="20240230")]), strict=True
        ).collect()


def test_funnel_steps_do_not_require_previous_steps(spark):
    events = [event("purchase", session=1), event("page_view", session=2)]
    assert_rows_equal(
        funnel(create_staged_df(spark, events)), [(MARCH_1, "v", 1, *[False] * 6, True)]
    )


def test_purchase_with_null_revenue_produces_items_but_no_transaction(spark):
    events = [purchase("T1", None, items=[item("pan"), None]), purchase("T2", items=[])]
    staged_df = create_staged_df(spark, [*events, purchase(None)])
    assert_rows_equal(transactions(staged_df).select("transaction_id"), [["T2"]])
    line_items_df = purchased_items(staged_df).select("transaction_id", "item_id")
    assert_rows_equal(line_items_df, [("T1", "pan"), ("T1", None)])


def test_daily_metrics_include_only_dates_with_sessions(spark):
    events = [
        *[purchase("T1", 10.0)] * 2,
        purchase("T2", 5.0, session=None),
        event("session_start", at=after(days=1)),
        purchase("T3", at=after(days=2), session=None),
        purchase("T4", event_date=None),
    ]
    assert_rows_equal(
        daily_metrics_from_events(create_staged_df(spark, events)),
        [
            (MARCH_1, 1, 0, 1, 0.0, 2, 25.0, 3, 2.0, 12.5),
            (MARCH_2, 1, 1, 0, 1.0, 0, 0.0, 0, None, None),
            (None, 1, 0, 1, 0.0, 0, 0.0, 0, None, None),
        ],
    )


def test_orders_deduplicate_to_earliest_purchase_event(spark):
    duplicates = [
        purchase("T1", 8.0),
        purchase("T1", 9.0),
        purchase("T1", 20.0, at=after(days=3)),
    ]
    actual_df = orders(
        create_staged_df(spark, [*duplicates, purchase(""), purchase("(not set)")])
    )
    assert_rows_equal(actual_df, [("T1", MARCH_1, NOON, "v", 9.0, 3, 37.0)])


def test_top_items_break_ties_by_name_and_sort_null_quantities_last(spark):
    line_items = [item("0", None), item("z", 2), *(item(name) for name in "jihgfedcba")]
    top_df = figures.top_items(
        purchased_items(create_staged_df(spark, [purchase("T1", items=line_items)]))
    )
    assert [row.item_name for row in top_df.collect()] == list("zabcdefghi")


def test_chart_rows_are_sorted(spark):
    staged_df = create_staged_df(
        spark, [event(at=after(days=1)), purchase("T1"), event(event_date=None)]
    )
    visits_df = figures.visits_by_date(daily_metrics_from_events(staged_df))
    assert [row.event_date for row in visits_df.collect()] == [None, MARCH_1, MARCH_2]
    steps_df = figures.purchase_funnel(funnel(staged_df))
    assert [row.step_order for row in steps_df.collect()] == [1, 2, 3, 4, 5, 6, 7]
