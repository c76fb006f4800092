"""Tests for the daily job, backfills and erasure on a dataset small enough to verify by hand."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from footfall.audits import queries as audits
from footfall.audits.stored import audit_marts
from footfall.marts.catalog import (
    DAILY_METRICS,
    FUNNEL,
    MARTS,
    SESSIONS,
    TRANSACTIONS,
    MartStore,
)
from footfall.marts.namespace import publish_namespace
from footfall.marts.staging import flatten_events
from footfall.plans import shard_sync
from footfall.plans.backfill import backfill
from footfall.plans.daily_run import UnfinishedRefreshError, run_daily
from footfall.plans.erasure import erase
from footfall.plans.quality import check_tables
from footfall.plans.run_log import RunLog, RunStatus
from footfall.reports.dashboard import REPORTS, refresh_reports
from footfall.reports.figures import purchase_funnel
from footfall.sources.export import ShardFolder, read_export
from footfall.sources.tables import MissingTableError
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    make_df,
    get_physical_plan,
)
from tests.shop import (
    MARCH_1,
    after,
    get_parquet_mtimes,
    event,
    create_export_df,
    item,
    purchase,
    unreadable,
    write_export,
)

# The lookback window for this run date starts on March 1.
AS_OF = date(2024, 3, 4)
LEAP_DAY = date(2024, 2, 29)

COMMON_EVENTS = [
    purchase("old", at=after(days=-1), visitor="early"),
    purchase("anonymous", visitor=None, items=[item(None, item_name="pan")]),
    purchase("repeated", visitor="twice"),
]
FIRST_EXPORT = [*COMMON_EVENTS, purchase("corrected", 1.0), event(visitor="withdrawn")]
NEXT_EXPORT = [
    *COMMON_EVENTS,
    purchase("corrected", 2.0),
    purchase("repeated", visitor="twice"),
    event(at=after(days=-1), visitor="too late"),
    event(None, at=after(days=3), visitor="new"),
]


@pytest.fixture(scope="module")
def next_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("next") / "export.parquet", NEXT_EXPORT)


@pytest.fixture(scope="module")
def after_first_run(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first")
    export_path = write_export(base_dir / "export.parquet", FIRST_EXPORT)
    run_daily(spark, export_path, f"{base_dir}/marts", AS_OF)
    return MartStore(spark, f"{base_dir}/marts")


@pytest.fixture(scope="module")
def after_next_run(spark, after_first_run, next_export, tmp_path_factory):
    root = shutil.copytree(
        after_first_run.root, f"{tmp_path_factory.mktemp('second')}/marts"
    )
    run_daily(spark, next_export, root, AS_OF)
    return MartStore(spark, root)


@pytest.fixture
def marts(spark, after_first_run, target):
    return MartStore(spark, shutil.copytree(after_first_run.root, target))


def visitors(marts):
    return marts.read(SESSIONS).select("event_date", "user_pseudo_id")


def test_initial_run_builds_all_dates_and_publishes_all_outputs(spark, after_first_run):
    root = after_first_run.root
    assert after_first_run.table(DAILY_METRICS).dates() == [LEAP_DAY, MARCH_1]
    assert RunLog(spark, root).latest().status == RunStatus.SUCCEEDED
    assert_rows_equal(spark.read.parquet(f"{root}/check_status"), [("pass", 10, 0)])
    assert {path.name for path in Path(root, "reports").iterdir()} == {
        r.name for r in REPORTS
    }
    assert_rows_equal(spark.read.parquet(f"{root}/reports/total_revenue"), [[31.0]])


def test_published_namespace_reflects_latest_data(
    spark, marts, next_export, after_next_run
):
    total_sql = "SELECT sum(total_sessions) FROM shop.daily_metrics"
    sessions_sql = f"SELECT count(*), ({total_sql}) FROM shop.sessions"
    for _ in range(2):
        publish_namespace(spark, next_export, marts.root, "shop")
        assert_rows_equal(spark.sql(sessions_sql), [(5, 5)])
    assert_frames_equal(
        spark.table("shop.staging"), flatten_events(read_export(spark, next_export))
    )
    backfill(spark, next_export, marts.root, LEAP_DAY, AS_OF)
    assert_rows_equal(spark.sql(sessions_sql), [(6, 6)])
    with pytest.raises(ValueError, match="is not the one"):
        publish_namespace(spark, next_export, after_next_run.root, "shop")


def test_incremental_run_merges_only_lookback_window(after_first_run, after_next_run):
    march_1_rows = [(MARCH_1, name) for name in (None, None, "twice", "v", "withdrawn")]
    assert_rows_equal(
        visitors(after_next_run), [(LEAP_DAY, "early"), *march_1_rows, (AS_OF, "new")]
    )
    assert_rows_equal(
        after_next_run.read(TRANSACTIONS).select("transaction_id", "revenue_usd"),
        [("old", 10.0), ("anonymous", 10.0), ("repeated", 10.0), ("corrected", 2.0)],
    )
    unchanged = (
        get_parquet_mtimes(after_first_run.root).items()
        & get_parquet_mtimes(after_next_run.root).items()
    )
    assert len(unchanged) == 5 and all(str(LEAP_DAY) in name for name, _ in unchanged)


def test_failed_check_fails_run_without_rollback(spark, after_next_run):
    run = RunLog(spark, after_next_run.root).latest()
    assert (run.status, run.failed_checks) == (
        RunStatus.FAILED,
        ["not_null(staging.event_name)"],
    )
    assert_rows_equal(
        spark.read.parquet(f"{after_next_run.root}/reports/total_revenue"), [[32.0]]
    )


def test_repeatedly_interrupted_run_matches_uninterrupted_run(
    spark, marts, next_export, after_next_run
):
    interrupt_steps = [
        "sessions staged",
        "transactions stored",
        "purchased_items staged",
        "funnel stored",
        "daily_metrics staged",
        "checks stored",
    ]

    def interrupt_at_next_step(step):
        if step == interrupt_steps[0]:
            raise InterruptedError(interrupt_steps.pop(0))

    while interrupt_steps:
        with pytest.raises(InterruptedError):
            run_daily(
                spark,
                next_export,
                marts.root,
                AS_OF,
                threads=1,
                progress=interrupt_at_next_step,
            )
        assert RunLog(spark, marts.root).latest().status == RunStatus.UNFINISHED

    assert run_daily(spark, next_export, marts.root, AS_OF).attempts == 7
    assert_frames_equal(marts.control_totals(), after_next_run.control_totals())
    assert marts.quarantine(TRANSACTIONS).read().count() == 2


def test_full_refresh_overwrites_existing_data(spark, marts, tmp_path):
    export_path = write_export(tmp_path / "export.parquet", [event(at=after(days=-30))])
    run_daily(spark, export_path, marts.root, AS_OF, full_refresh=True)
    day = date(2024, 1, 31)
    assert_rows_equal(
        marts.control_totals(),
        [("sessions", day, 1, 1.0), ("daily_metrics", day, 1, 0.0)],
    )


def test_full_refresh_interrupted_in_any_mart_preserves_all_dates(
    spark, marts, next_export
):
    dates = {
        mart: marts.read(mart).select("event_date").distinct().collect()
        for mart in MARTS
    }
    for mart in MARTS:

        def interrupt(step, interrupt_step=f"{mart.name} staged"):
            if step == interrupt_step:
                raise InterruptedError(step)

        with pytest.raises(InterruptedError):
            run_daily(
                spark,
                next_export,
                marts.root,
                AS_OF,
                True,
                threads=1,
                progress=interrupt,
            )
        assert set(dates[mart]) <= set(marts.read(mart).select("event_date").collect())
        if mart is not MARTS[-1]:
            with pytest.raises(UnfinishedRefreshError, match="daily_metrics"):
                run_daily(spark, next_export, marts.root, AS_OF)
    assert_rows_equal(refresh_reports(spark, marts.root)["total_revenue"], [[42.0]])
    assert run_daily(spark, next_export, marts.root, AS_OF, True).attempts == 6
    assert marts.read(SESSIONS).count() == 6


def test_daily_run_checks_and_reports_all_dates_without_reading_old_partitions(
    spark, tmp_path, target
):
    shards = ShardFolder(spark, f"{tmp_path}/raw 100%é")
    marts = MartStore(spark, target)
    shards.add(create_export_df(spark, [*FIRST_EXPORT, event(None, at=after(days=-1))]))
    run_daily(spark, f"{shards.path}/events_*", target, AS_OF)

    shards.replace(
        MARCH_1, create_export_df(spark, [purchase("new", visitor="w"), event(None)])
    )
    old_partitions = [
        f"{target}/{m.name}/event_date={LEAP_DAY}"
        for m in (SESSIONS, TRANSACTIONS, FUNNEL)
    ]
    with unreadable(f"{shards.path}/events_20240229", *old_partitions):
        run_daily(spark, f"{shards.path}/events_*", target, AS_OF)

    full_checks_df = check_tables(
        flatten_events(shards.read_matching()), marts.read_all(), str(tmp_path)
    )
    assert_frames_equal(spark.read.parquet(f"{target}/check_results"), full_checks_df)
    assert_rows_equal(
        full_checks_df.filter("NOT passed").select("rows_checked", "failures"), [(4, 2)]
    )
    published_df = spark.read.parquet(f"{target}/reports/purchase_funnel")
    assert_frames_equal(published_df, purchase_funnel(marts.read(FUNNEL)))


def test_interrupted_sync_resumes_without_reading_other_shards(
    spark, marts, next_export, tmp_path, monkeypatch
):
    shards = ShardFolder(spark, f"{tmp_path}/raw")
    shards.add(create_export_df(spark, FIRST_EXPORT))
    args = spark, shards.path, next_export, MARCH_1, marts.root
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(shard_sync, "rebuild_dates", Mock(side_effect=InterruptedError))
        shard_sync.sync_shards(*args)
    with unreadable(f"{shards.path}/events_20240229"):
        actual_df = shard_sync.sync_shards(*args)
    expected = [
        (MARCH_1, "unchanged", 4, 0, 0, 3, 32.0),
        (AS_OF, "unchanged", 1, 0, 0, 1, 0.0),
    ]
    assert_rows_equal(actual_df, expected)
    assert_rows_equal(
        spark.read.parquet(f"{marts.root}/reports/total_revenue"), [[42.0]]
    )


def test_sync_diff_counts_duplicates_without_aggregating_before_shuffle(spark):
    existing = [
        *[event()] * 3,
        purchase("T1", 5.0),
        event(items=[]),
        event(visitor=None),
    ]
    incoming = [*[event()] * 2, purchase("T1", 6.0), *[event(visitor=None)] * 3]
    diff_df = shard_sync._diff_events(
        create_export_df(spark, existing), create_export_df(spark, incoming)
    )
    stages = get_physical_plan(diff_df).partition("Union")[0].split("Exchange")
    assert len(stages) == 3 and "Aggregate" not in stages[-1]
    assert_rows_equal(diff_df, [(MARCH_1, "changed", 3, 3, 3)])


def test_audits_check_target_marts_without_modifying_them(
    spark, after_next_run, tmp_path
):
    export_path = write_export(tmp_path / "event_reexport.parquet", NEXT_EXPORT)
    root = after_next_run.root
    mtimes_before = get_parquet_mtimes(after_next_run.root)
    findings_df = audit_marts(spark, root, export_path, AS_OF, LEAP_DAY).filter(
        "mart = 'sessions'"
    )
    drift = [(LEAP_DAY, "missing"), (MARCH_1, "withdrawn"), (MARCH_1, "repeated")]
    expected = [
        ("merge_keys", MARCH_1, "null_key", 1),
        *(("drift", *case, 1) for case in drift),
    ]
    assert_rows_equal(findings_df.drop("mart"), expected)

    kwargs = {"spark": spark, "data_dir": str(tmp_path), "as_of": AS_OF, "target": root}
    assert_rows_equal(
        audits.incremental_drift(**kwargs).select("event_date", "finding"), drift
    )
    key_findings_df = audits.check_merge_keys(**kwargs).filter("mart = 'sessions'")
    assert_rows_equal(
        key_findings_df.select("finding", "stored_rows"), [("null_key", 2)]
    )
    duplicates_df = audits.check_mart_consistency(**kwargs).filter("mart = 'sessions'")
    assert_rows_equal(duplicates_df, [("sessions", MARCH_1, "repeated_key", 1)])
    assert get_parquet_mtimes(root) == mtimes_before


@pytest.mark.parametrize("full_refresh", [False, True])
def test_strict_run_fails_before_modifying_data(spark, marts, tmp_path, full_refresh):
    export_path = write_export(
        tmp_path / "export.parquet", [event(), event(event_date="2024-03-01")]
    )
    mtimes_before = get_parquet_mtimes(marts.root)
    with pytest.raises(PySparkException, match="Unreadable event_date"):
        run_daily(spark, export_path, marts.root, AS_OF, full_refresh, strict=True)
    assert get_parquet_mtimes(marts.root) == mtimes_before


def test_backfill_overwrites_date_range_from_export(spark, marts, tmp_path):
    events = [event(at=after(days=days), visitor="found") for days in (-2, -1, 1)]
    export_path = write_export(tmp_path / "export.parquet", events)
    backfill(spark, export_path, marts.root, LEAP_DAY, MARCH_1)
    assert_rows_equal(visitors(marts), [(LEAP_DAY, "found")])
    expected = [("sessions", LEAP_DAY, 1, 1.0), ("daily_metrics", LEAP_DAY, 1, 0.0)]
    assert_rows_equal(marts.control_totals(), expected)
    assert_rows_equal(
        spark.read.parquet(f"{marts.root}/reports/total_revenue"), [[0.0]]
    )


def test_backfill_requires_existing_marts_and_valid_date_range(
    spark, next_export, target
):
    with pytest.raises(MissingTableError):
        backfill(spark, next_export, target, LEAP_DAY, MARCH_1)
    with pytest.raises(ValueError, match="before it starts"):
        backfill(spark, next_export, target, MARCH_1, LEAP_DAY)


def test_erasure_removes_requested_visitors_from_all_files(
    spark, after_next_run, target
):
    marts = MartStore(spark, shutil.copytree(after_next_run.root, target))
    request_rows = [["early"], ["twice"], ["twice"], [None], [" v"]]
    requests_df = make_df(spark, request_rows, "user_pseudo_id STRING")
    erase(marts, requests_df)

    files = [f"{target}/{name}" for name in get_parquet_mtimes(target)]
    remaining_df = spark.read.schema(requests_df.schema).parquet(*files).distinct()
    assert_rows_equal(remaining_df, [[None], ["v"], ["withdrawn"], ["new"]])
    daily_df = marts.read(DAILY_METRICS).select(
        "event_date", "total_sessions", "total_revenue_usd"
    )
    assert_rows_equal(daily_df, [(MARCH_1, 4, 12.0), (AS_OF, 1, 0.0)])
    assert_rows_equal(spark.read.parquet(f"{target}/reports/total_revenue"), [[12.0]])
