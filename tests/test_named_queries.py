"""Tests that named queries are documented and handle extreme timestamps."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from footfall.named_queries import named_queries
from tests.shop import event, purchase, write_input_tables


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in named_queries() if f"`{name}`" not in query_docs] == []


def test_queries_handle_extreme_timestamps(spark, tmp_path):
    events = [
        {**row, "event_timestamp": timestamp}
        for timestamp in (-(2**63), -1, 2**63 - 1)
        for row in (event("begin_checkout"), purchase(f"T{timestamp}"))
    ]
    data_dir = write_input_tables(tmp_path, event_export=events)
    expected_counts = {
        "sessionize_by_inactivity": 3,
        "unusual_sessions": 1,
        "revenue_attribution": 1,
        "stream_hourly_revenue": 3,
        "stream_live_activity": 13,
        "stream_checkout_outcomes": 3,
    }
    with ThreadPoolExecutor(3) as pool:
        results = pool.map(
            lambda name: named_queries()[name](spark, data_dir).toArrow(),
            expected_counts,
        )
    assert dict(zip(expected_counts, map(len, results))) == expected_counts
