"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import shutil
from dataclasses import replace
from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest

from footfall.sources.export import stream_export
from footfall.streaming import queries
from footfall.streaming.buckets import BucketedTable, Bucketing
from footfall.streaming.marts import LIVE_SESSIONS
from footfall.streaming.monitors import DAY_COLUMN
from footfall.streaming.tables import LIVE_TABLES
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_shop import generate_edge_case_tables
from tests.shop import (
    after,
    get_parquet_mtimes,
    event,
    purchase,
    create_staged_df,
    unreadable,
    write_export,
)

STREAMS = [
    (queries.stream_stage_events, "staged_events"),
    (queries.stream_sessions_upsert, "sessions"),
    (queries.stream_daily_metrics, "daily_metrics"),
    (queries.stream_hourly_revenue, "hourly_revenue"),
    (queries.stream_live_activity, "live_activity"),
    (queries.stream_checkout_outcomes, "checkout_outcomes"),
]


@pytest.mark.parametrize("query, table", STREAMS)
def test_out_of_order_events_and_replay_match_reference_sql(
    spark, tmp_path, target, query, table
):
    events = generate_edge_case_tables(seed=2)["event_export"]
    Random(0).shuffle(events)
    export_dir = tmp_path / "event_export.parquet"
    for batch_id in range(2):
        write_export(export_dir / f"{batch_id}.parquet", events[batch_id::3])
        query(spark, str(tmp_path), target)

    # Simulate a crash after the second batch is written but before its commit is logged.
    for commit_file in Path(target, "stream_state", table, "progress", "commits").glob(
        "*1*"
    ):
        commit_file.unlink()
    write_export(export_dir / "2.parquet", events[2::3])
    assert_matches_sql(query(spark, str(tmp_path), target), tmp_path, table)


def test_running_stream_rewrites_only_partitions_with_late_events(
    spark, tmp_path, target
):
    start_events = [
        event("session_start", after(days=days), session=days) for days in (0, 40)
    ]
    write_export(tmp_path / "export" / "0.parquet", start_events)
    stream = LIVE_SESSIONS.start(
        stream_export(spark, f"{tmp_path}/export"), target, "0 seconds"
    )
    try:
        stream.processAllAvailable()
        mtimes_before = get_parquet_mtimes(f"{target}/sessions")
        late_file = write_export(
            tmp_path / "late.parquet", [event("page_view", session=0)]
        )
        Path(late_file).rename(tmp_path / "export" / "1.parquet")
        stream.processAllAvailable()
    finally:
        stream.stop()

    actual_df = LIVE_SESSIONS.read(spark, target).select("ga_session_id", "is_bounced")
    assert_rows_equal(actual_df, [(0, False), (40, True)])
    assert (
        len(mtimes_before.items() & get_parquet_mtimes(f"{target}/sessions").items())
        == 1
    )


@pytest.mark.parametrize("table", LIVE_TABLES, ids=lambda table: table.name)
def test_late_event_updates_one_bucket_after_partition_growth(
    spark, tmp_path, target, table
):
    def make_visit(index):
        offset = index * 216
        fields = {
            "visitor": f"v{index}",
            "at": after(hours=-12, seconds=offset),
            "session": offset,
        }
        return [event("begin_checkout", **fields), purchase(f"T{index}", **fields)]

    table = replace(table, keys_per_bucket=35)
    batches = [
        sum(map(make_visit, indices), []) for indices in (range(60), range(50, 400))
    ]
    for batch_id in (0, 1, 1):
        table.apply_batch(create_staged_df(spark, batches[batch_id]), batch_id, target)

    # Apply the batch to a copy to find which buckets change, then make the rest unreadable.
    late_df = create_staged_df(spark, make_visit(7))
    copy_dir = shutil.copytree(target, f"{tmp_path}/trial")
    table.apply_batch(late_df, 2, copy_dir)
    bucket_files = {name for name in get_parquet_mtimes(target) if "bucket=" in name}
    unchanged_files = bucket_files & get_parquet_mtimes(copy_dir).keys()
    assert len(bucket_files) >= 32 and len(unchanged_files) >= 0.9 * len(bucket_files)
    with unreadable(
        *(
            Path(target, name).parent
            for name in unchanged_files
            if "subtotals" not in name
        )
    ):
        table.apply_batch(late_df, 2, target)

    write_export(tmp_path / "event_export.parquet", sum(batches, make_visit(7)))
    assert_matches_sql(table.read(spark, target).drop(DAY_COLUMN), tmp_path, table.name)


def test_sessions_in_same_hour_map_to_subset_of_buckets(spark):
    sessions_df = spark.range(86_400).selectExpr(
        "DATE '2024-03-01' AS event_date",
        "string(id) AS user_pseudo_id",
        "id AS ga_session_id",
    )
    bucketing = Bucketing("event_date", LIVE_SESSIONS.key, LIVE_SESSIONS.hour)
    bucketed_df = bucketing.assign(sessions_df, {"2024-03-01": 256})
    assert len(bucketing.cells(bucketed_df)) == 24 * 8
    assert len(bucketing.cells(bucketed_df.filter("ga_session_id < 3600"))) == 8


def test_retry_after_failed_state_write_does_not_double_count(
    spark, target, monkeypatch
):
    table = replace(LIVE_SESSIONS, keys_per_bucket=2)
    batches = [
        [event(session=session_id) for session_id in range(count)] for count in (2, 9)
    ]
    table.apply_batch(create_staged_df(spark, batches[0]), 0, target)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            BucketedTable, "replace_dates", Mock(side_effect=InterruptedError)
        )
        table.apply_batch(create_staged_df(spark, batches[1]), 1, target)
    table.apply_batch(create_staged_df(spark, batches[1]), 1, target)
    actual_df = table.read(spark, target).select("ga_session_id", "total_events")
    assert_rows_equal(
        actual_df, [(session_id, 1 + (session_id < 2)) for session_id in range(9)]
    )


def test_timestamp_in_wrong_unit_does_not_fail_stream(spark, tmp_path, target):
    nanos_purchase = purchase(
        "T2", event_timestamp=purchase("T2")["event_timestamp"] * 1000
    )
    write_export(tmp_path / "event_export.parquet", [purchase("T1"), nanos_purchase])
    hourly_df = queries.stream_hourly_revenue(spark, str(tmp_path), target)
    assert_rows_equal(
        hourly_df.selectExpr("year(hour_start)", "purchases"), [(2024, 1), (56135, 1)]
    )
