"""Analytics tests: hand-computed cases, very large sessions and logic that plain SQL can't check."""

from collections import Counter
from datetime import date
from itertools import groupby, pairwise

import numpy as np
from pyspark.sql import functions as F

from footfall.analytics import queries
from footfall.analytics.attribution import attribute_revenue_by_channel
from footfall.analytics.buyers import compute_rfm_scores, compute_second_order_curve
from footfall.analytics.choices import summarize_payment_methods
from footfall.analytics.experiments import compute_variant_results
from footfall.analytics.funnels import funnel_in_order
from footfall.analytics.lists import build_position_report
from footfall.analytics.refunds import compute_net_revenue, compute_return_rates
from footfall.analytics.sequences import frequent_sequences
from footfall.analytics.sketches import estimate_audience_overlap
from footfall.marts.purchases import orders
from footfall.marts.sessions import sessions
from footfall.marts.staging import read_staged
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_frames_equal,
    run_reference_sql,
)
from tests.shop import (
    MARCH_1,
    after,
    event,
    create_export_df,
    item,
    purchase,
    create_staged_df,
)

MARCH_2 = date(2024, 3, 2)


def test_funnel_matches_reference_sql_for_oversized_sessions(spark, odd_data):
    result = funnel_in_order(read_staged(spark, odd_data), longest_trace=3)
    assert_matches_sql(result, odd_data, "funnel_in_order")


def test_frequent_sequences_match_reference_sql_for_oversized_sessions(spark, odd_data):
    result = frequent_sequences(read_staged(spark, odd_data), longest_trace=5)
    assert_matches_sql(result, odd_data, "frequent_sequences")


def test_attribution_window_bounds_are_inclusive(spark):
    start_times = {
        "too early": after(days=-30, microseconds=-1),
        "first": after(days=-30),
        "last": after(),
        "too late": after(microseconds=1),
    }
    visits = [
        event(at=start_time, session=session_id, traffic_source={"source": source})
        for session_id, (source, start_time) in enumerate(start_times.items())
    ]
    staged_df = create_staged_df(spark, [*visits, purchase("T1", 8.0, session=None)])
    assert_rows_equal(
        attribute_revenue_by_channel(sessions(staged_df), orders(staged_df)),
        [("first", None, 1, 8.0, 0.0, 4.0), ("last", None, 1, 0.0, 8.0, 4.0)],
    )


def test_rfm_treats_nan_revenue_as_zero(spark):
    purchases = [
        purchase("T1", float("nan"), visitor="a"),
        purchase("T2", 0.125, visitor="b"),
    ]
    scores_df = compute_rfm_scores(orders(create_staged_df(spark, purchases)), MARCH_1)
    assert_rows_equal(scores_df, [("a", 0, 1, 0, 1, 1, 1), ("b", 0, 1, 13, 1, 1, 3)])


def test_purchase_is_attributed_to_last_attempted_payment_method(spark):
    def make_attempt(method, minute, visitor):
        parameters = {"payment_type": method}
        return event(
            "add_payment_info", after(minutes=minute), visitor, parameters=parameters
        )

    events = [make_attempt("broken", 0, "gives up"), make_attempt("card", 0, None)]
    for visitor in "abc":
        events += [
            make_attempt(method, n, visitor)
            for n, method in enumerate(["broken", "broken", "card"])
        ]
        events.append(purchase(visitor, at=after(minutes=25), visitor=visitor))
    expected = [("broken", 7, 4, 0, 3, 0.0), ("card", 4, 3, 3, 0, 1.0)]
    assert_rows_equal(
        summarize_payment_methods(create_export_df(spark, events)), expected
    )


def test_handles_refunds_without_line_items_or_total(spark):
    def make_refund(order_id, total, line_items):
        return purchase(
            order_id, total, name="refund", at=after(days=1), items=line_items
        )

    staged_df = create_staged_df(
        spark,
        [
            *[purchase("whole", 30.0, items=[item("pan", 2), item("lid")])] * 2,
            make_refund("whole", -30.0, []),
            purchase("bare", 5.0, items=[item("cup")]),
            make_refund("bare", None, None),
            purchase("no total", 40.0, items=[item("pan", 4)]),
            *[make_refund("no total", None, [item("pan", price_in_usd=10.0)])] * 2,
            purchase("discount", 20.0, items=[item("lid", 3)]),
            make_refund("discount", 2.0, []),
            make_refund("discount", None, [item("lid")]),
            make_refund("unknown order", 7.0, [item("pan", 3)]),
        ],
    )
    expected_by_date = [
        (MARCH_1, 4, 4, 95.0, 47.0, 0.0, 1, 48.0),
        (MARCH_2, 0, 0, 0.0, 0.0, 7.0, 0, 0.0),
    ]
    assert_rows_equal(compute_net_revenue(staged_df), expected_by_date)
    expected_by_item = [
        ("pan", 6, 3, 3, 0.5),
        ("lid", 4, 2, 0, 0.5),
        ("cup", 1, 1, 0, 1.0),
    ]
    assert_rows_equal(compute_return_rates(staged_df), expected_by_item)


def test_visitor_is_assigned_to_variant_of_first_exposure(spark):
    def make_exposure(variant, visitor, minute=1):
        return event(
            at=after(minutes=minute),
            visitor=visitor,
            parameters={"experiment": variant},
        )

    events = [
        make_exposure("old", "v"),
        make_exposure("new", "v", 2),
        purchase("T1", at=after(minutes=3)),
    ]
    events += [
        make_exposure("old", "b"),
        purchase("T2", visitor="c"),
        make_exposure("new", "c"),
    ]
    result = compute_variant_results(create_export_df(spark, events))
    rounded_df = result.withColumns(
        {bound: F.round(bound, 4) for bound in ("rate_low", "rate_high")}
    )
    expected = [
        ("old", 2, 1, 1, 0.5, 0.0945, 0.9055),
        ("new", 1, 0, 0, 0.0, 0.0, 0.7935),
    ]
    assert_rows_equal(rounded_df, expected)


def test_second_order_curve_right_censors_recent_buyers(spark):
    order_days = {
        "soon": (-10, -8),
        "late": (-10, -4, -3),
        "never": (-10,),
        "recent": (-3,),
    }
    purchases = [
        purchase(f"{v}{n}", at=after(days=n), visitor=v)
        for v in order_days
        for n in order_days[v]
    ]
    assert_rows_equal(
        compute_second_order_curve(orders(create_staged_df(spark, purchases)), MARCH_1),
        [(2, 4, 1, 0.25), (3, 3, 0, 0.25), (6, 2, 1, 0.625), (10, 1, 0, 0.625)],
    )


def test_click_is_attributed_to_latest_highest_ranked_impression(spark):
    def make_item_event(name, minute, item_ids, page="/list?sort=1"):
        items = [item_id and item(item_id) for item_id in item_ids]
        return event(
            name, after(minutes=minute), parameters={"page_location": page}, items=items
        )

    events = [
        make_item_event("select_item", 0, "c"),
        make_item_event("view_item_list", 1, "abc"),
        make_item_event("purchase", 2, "b"),
        make_item_event("view_item_list", 3, [None, "a", "a"], "/sale"),
        *(make_item_event("select_item", minute, "ab") for minute in (40, 60)),
        make_item_event("purchase", 50, "a"),
    ]
    list_page_rows = [
        ("/list", 1, 1, 0, 0, 0.0),
        ("/list", 2, 1, 1, 0, 1.0),
        ("/list", 3, 1, 0, 0, 0.0),
    ]
    sale_page_rows = [("/sale", 2, 1, 1, 1, 1.0), ("/sale", 3, 1, 0, 0, 0.0)]
    assert_rows_equal(
        build_position_report(create_staged_df(spark, events)),
        list_page_rows + sale_page_rows,
    )


def test_audience_overlap_is_independent_of_sketch_block_size(spark, odd_data):
    staged_df = read_staged(spark, odd_data)
    assert_frames_equal(
        estimate_audience_overlap(staged_df, block_sketches=2),
        estimate_audience_overlap(staged_df),
    )


def test_removal_effects_match_markov_chain_solved_per_medium(spark, any_data):
    paths = list(journeys(run_reference_sql(any_data, "sessions")))
    journey_counts = Counter(state for path in paths for state in set(path[1:-1]))
    effects = {
        state: 1 - chance(paths, state) / chance(paths, None)
        for state in journey_counts
    }
    conversions = sum(path[-1] == "converted" for path in paths)
    assert_rows_equal(
        queries.removal_effect_attribution(spark, any_data),
        [
            (
                *state,
                journey_counts[state],
                effect,
                conversions * effect / sum(effects.values()),
            )
            for state, effect in effects.items()
        ],
    )


def journeys(session_rows):
    """Yield each journey's states. Mediums are tuples so they can't collide with start/end states."""

    def sort_key(row):
        event_date = row["event_date"] or date.max
        return (
            row["user_pseudo_id"],
            row["session_start_ts"],
            row["ga_session_id"],
            event_date,
        )

    sorted_rows = sorted(
        (row for row in session_rows if row["user_pseudo_id"] is not None), key=sort_key
    )
    for _, visitor_sessions in groupby(sorted_rows, lambda row: row["user_pseudo_id"]):
        path = []
        for session in visitor_sessions:
            path.append((session["traffic_medium"],))
            if session["has_purchase"]:
                yield ["start", *path, "converted"]
                path = []
        if path:
            yield ["start", *path, "lost"]


def chance(paths, removed_state):
    """Return the Markov chain's conversion probability if entering `removed_state` ends a walk."""
    states = list({state for path in paths for state in path})
    counts = np.zeros((len(states), len(states)))
    for path in paths:
        for src, dst in pairwise(map(states.index, path)):
            counts[src, dst] += 1
    transitions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected_visits = np.linalg.inv(
        np.eye(len(states)) - transitions * [state != removed_state for state in states]
    )
    return float(expected_visits[states.index("start"), states.index("converted")])
