"""Tests comparing the generic operators with Python references or standard window functions."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, when, zeroifnull

from footfall.operators.checks import CheckKind, ColumnCheck, failing_rows, run_checks
from footfall.operators.components import connected_components
from footfall.operators.joins import with_group_aggregates
from footfall.operators.markov import compute_removal_effects
from footfall.operators.merge import upsert, upsert_unique
from footfall.operators.ordered import SlicedWindow
from footfall.operators.pairs import find_cooccurring_pairs
from tests.compare import assert_rows_equal, assert_frames_equal, make_df

KEY_VALUE_SCHEMA = "key STRING, value INT"


@pytest.mark.parametrize("null_safe", [False, True])
def test_unique_upsert_updates_inserts_and_never_deletes(spark, null_safe):
    target_df = make_df(
        spark, [("kept", 1), ("updated", 1), (None, 1), ("", 1)], KEY_VALUE_SCHEMA
    )
    source_df = make_df(
        spark, [("updated", None), ("new", 2), (None, 2)], KEY_VALUE_SCHEMA
    )
    expected = [("kept", 1), ("updated", None), ("new", 2), (None, 2), ("", 1)]
    unmatched = [] if null_safe else [(None, 1)]
    assert_rows_equal(
        upsert_unique(target_df, source_df, ["key"], null_safe), expected + unmatched
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_upsert_handles_duplicate_keys_in_source_and_target(spark, null_safe):
    target_rows = [("kept", 1), ("twice", 1), ("twice", 2), ("clash", 1), (None, 1)]
    source_rows = [
        ("twice", None),
        ("clash", 5),
        ("clash", 5),
        ("new", 6),
        ("new", 7),
        (None, 8),
    ]
    merged_df, conflicts_df = upsert(
        make_df(spark, target_rows, KEY_VALUE_SCHEMA),
        make_df(spark, source_rows, KEY_VALUE_SCHEMA),
        ["key"],
        null_safe,
    )
    inserted = [("new", 6), ("new", 7), (None, 8)]
    expected = [("kept", 1), *[("twice", None)] * 2, ("clash", 1), *inserted]
    assert_rows_equal(merged_df, expected if null_safe else [*expected, (None, 1)])
    assert_rows_equal(conflicts_df, [("clash", 5)] * 2)


def test_checks_count_null_rows_and_duplicate_values(spark):
    df = make_df(
        spark, [(None, 1), (None, 2), *[("a", 3)] * 3, ("", 4)], KEY_VALUE_SCHEMA
    )
    not_null, unique = (ColumnCheck("t", "key", kind) for kind in CheckKind)
    assert_rows_equal(
        run_checks(
            {"t": df}, [not_null, unique, ColumnCheck("t", "value", CheckKind.NOT_NULL)]
        ),
        [
            ("t", "key", "not_null", 6, 2, False),
            ("t", "key", "unique", 6, 1, False),
            ("t", "value", "not_null", 6, 0, True),
        ],
    )
    assert_rows_equal(failing_rows(df, not_null), [(None, 1), (None, 2)])
    assert_rows_equal(failing_rows(df, unique), [("a", 3)] * 3)


def test_group_aggregates_match_window_aggregates(spark):
    key = when(col("id") % 3 == 0, col("id") % 50)
    df = spark.range(3000).select(key.alias("key"), "id")
    actual_df = with_group_aggregates(df, ["key"], "id", total=F.sum("id"))
    assert_frames_equal(
        actual_df, df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    )


def test_sliced_window_matches_standard_window(spark):
    rng = Random(3)
    rows = [
        (rng.choice("aaab"), position, rng.choice([None, None, None, 1, -2]))
        for position in rng.sample(range(-400, 400), 300)
    ]
    df = make_df(spark, rows, "key STRING, place INT, value INT")
    sliced_window = SlicedWindow(["key"], floor(col("place") / 7), ["place"])
    window = Window.partitionBy("key").orderBy("place")

    amount = zeroifnull("value")
    totals_df = df.withColumn("total", F.sum(amount).over(window))
    assert_frames_equal(sliced_window.running_totals(df, total=amount), totals_df)
    next_non_null = first("value", True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    assert_frames_equal(
        sliced_window.next_value(df, "value", "next"),
        df.withColumn("next", next_non_null),
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = Random(5).sample(range(1000), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    ring = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *list(zip(ring, [*ring[1:], ring[0]])) * 2,
        (2000, 2000),
    ]
    groups = (chain, star, ring)
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, edges, "a INT, b INT"), "a", "b"), expected
    )


@pytest.mark.parametrize("block_items", [3, 256])
def test_cooccurring_pairs_match_brute_force_counts(spark, block_items):
    rng = Random(7)
    sizes = [40, 40, 25, *rng.choices([1, 2, 3, 5], k=60)]
    basket_items = [rng.choices(range(45), k=size) for size in sizes]
    basket_items += basket_items[1:6]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    assert_rows_equal(
        find_cooccurring_pairs(
            make_df(spark, rows, "basket INT, item INT"), block_items
        ),
        [
            (a, b, n, item_counts[a], item_counts[b], len(baskets))
            for (a, b), n in pair_counts.items()
            if n > 1
        ],
    )


@pytest.mark.parametrize("block_states", [2, 512])
def test_removal_effects_match_solving_chain_with_each_state_removed(
    spark, block_states
):
    states = ["start", "a", "b", "dead end", "goal", "lost"]
    counts = np.zeros((6, 6))
    counts[:4] = [
        [0, 5, 3, 1, 0, 0],
        [0, 1, 2, 0, 3, 4],
        [0, 1, 0, 1, 2, 6],
        [0, 0, 0, 0, 0, 2],
    ]
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_conversion_prob(removed_state: str | None) -> float:
        mask = np.array([state != removed_state for state in states])
        return float(
            mask[0] * np.linalg.inv(np.eye(6) - transition_matrix * mask)[0, 4]
        )

    edges = [
        (states[a], states[b], int(counts[a, b])) for a, b in zip(*counts.nonzero())
    ]
    transitions_df = make_df(spark, edges, "source STRING, target STRING, count BIGINT")
    actual_df = compute_removal_effects(transitions_df, "start", "goal", block_states)
    assert_rows_equal(
        actual_df,
        [
            (state, 1 - compute_conversion_prob(state) / compute_conversion_prob(None))
            for state in states
        ],
    )


def test_removal_effects_on_large_hub_graph_match_matrix_inversion(spark):
    num_states, rng = 1503, np.random.default_rng(1)
    start = 0
    hub = 1
    goal = num_states - 2
    dropoff = num_states - 1
    channels = np.arange(hub, goal)
    counts = np.zeros((num_states, num_states), int)
    counts[start, channels] = counts[hub, channels] = counts[
        channels, rng.permutation(channels)
    ] = 1
    counts[channels, hub], counts[channels, goal], counts[channels, dropoff] = (
        6,
        channels % 3,
        2,
    )
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(num_states) - transition_matrix)
    effects = visits[start] / visits.diagonal() * visits[:, goal] / visits[start, goal]

    edges = [(str(a), str(b), int(counts[a, b])) for a, b in zip(*counts.nonzero())]
    transitions_df = make_df(spark, edges, "source STRING, target STRING, count BIGINT")
    actual_df = compute_removal_effects(transitions_df, str(start), str(goal))
    assert_rows_equal(actual_df, zip(map(str, range(num_states)), effects.tolist()))
