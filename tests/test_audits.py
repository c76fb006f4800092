"""Tests for audits against hand-computed results."""

import pytest
from pyspark.sql.functions import datediff, spark_partition_id

from footfall.audits.deliveries import distinct_events
from footfall.audits.queries import dedupe_events, delivery_delays
from footfall.operators import repeats
from footfall.plans.queries import trace_check_failures
from footfall.sources.inputs import read_input
from tests.compare import assert_rows_equal
from tests.shop import after, event, item, purchase, write_input_tables


def test_delivery_delays_report_cumulative_share(spark, tmp_path):
    late_purchase = purchase("T1", 8.0, received_at=after(days=2, hours=12))
    events = [
        event(),
        event(),
        event(received_at=after(days=-1)),
        late_purchase,
        event(event_date=""),
    ]
    result = delivery_delays(spark, write_input_tables(tmp_path, event_export=events))
    assert_rows_equal(result, [(-1, 1, 0.0, 0.25), (0, 2, 0.0, 0.75), (3, 1, 8.0, 1.0)])


def test_only_duplicate_events_are_shuffled(spark, tmp_path):
    events = [event(visitor=str(n)) for n in (*range(200), 0, 0, 1)]
    export_df = read_input(
        spark, write_input_tables(tmp_path, event_export=events), "event_export"
    )
    # The export has a single partition, so any row with a nonzero partition ID was shuffled.
    result = distinct_events(export_df).select("copies", spark_partition_id() > 0)
    assert_rows_equal(result, [(1, False)] * 198 + [(2, True), (3, True)])


@pytest.mark.parametrize("filter_words", [1, repeats.FILTER_WORDS])
def test_deduplication_compares_full_events_on_hash_collision(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", filter_words)
    events = [
        *(event(visitor="lists", items=items) for items in (None, [], [None])),
        *(purchase("T1", revenue, visitor="zero") for revenue in (0.0, -0.0)),
        *(purchase("T2", float(text), visitor="nan") for text in ("nan", "-nan")),
        *(event(visitor=str(n % 150), received_at=after(days=n)) for n in range(250)),
    ]
    result = dedupe_events(spark, write_input_tables(tmp_path, event_export=events))
    days_apart = datediff("last_received_at", "first_received_at")
    assert_rows_equal(
        result.select("user_pseudo_id", "copies", days_apart),
        [
            *[("lists", 1, 0)] * 3,
            ("zero", 2, 0),
            ("nan", 2, 0),
            *((str(n), 2, 150) for n in range(100)),
            *((str(n), 1, 0) for n in range(100, 150)),
        ],
    )


def test_check_failures_are_traced_to_visitors_and_orders(spark, tmp_path):
    invalid_purchase = purchase("T1", items=[item("pan", item_name=None)] * 2)
    events = [
        event(),
        event(None, visitor="a"),
        event(visitor="b", event_date="?"),
        invalid_purchase,
    ]
    result = trace_check_failures(
        spark, write_input_tables(tmp_path, event_export=events)
    )
    assert_rows_equal(
        result.drop("check_name"),
        [
            ("staging", "event_name", "20240301", "a", 1, None, 1),
            ("sessions", "event_date", None, "b", 1, None, 1),
            ("daily_metrics", "event_date", None, None, None, None, 1),
            ("purchased_items", "item_name", "2024-03-01", "v", 1, "T1", 2),
        ],
    )
