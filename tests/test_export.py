"""Tests for writing, filtering and screening the raw export."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, date_add, date_format, isnull, lit

from footfall.audits.deliveries import SCREENED_EVENTS, screen_export
from footfall.marts.daily import daily_metrics_from_events
from footfall.marts.sessions import sessions
from footfall.marts.staging import flatten_events
from footfall.sources.export import ShardFolder, filter_date_range, read_export
from footfall.sources.inputs import read_input
from footfall.sources.parquet import OPEN_FILES_SETTING, unsorted_writes
from footfall.sources.pseudonyms import write_pseudonymized
from footfall.sources.schema import EXPORT, SchemaError
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    get_physical_plan,
    settings,
)
from tests.shop import MARCH_1, get_parquet_mtimes, event, create_export_df, unreadable


@pytest.fixture(scope="module")
def export(spark, odd_data):
    return read_input(spark, odd_data, "event_export")


@pytest.fixture(scope="module")
def shards(spark, export, tmp_path_factory):
    folder = ShardFolder(spark, f"{tmp_path_factory.mktemp('export')}/shards")
    folder.add(export)
    return folder


def test_shards_round_trip_export_and_reject_overwrite(export, shards):
    with pytest.raises(FileExistsError):
        shards.add(export.limit(1))
    assert_frames_equal(shards.read_matching().drop("shard"), export)


def test_overpartitioned_export_is_compacted_to_one_file_per_shard(
    spark, sample_data, target
):
    shards = ShardFolder(spark, target)
    shards.add(read_input(spark, sample_data, "event_export").repartition(12))
    assert (
        len(get_parquet_mtimes(target))
        == shards.read_matching().select("shard").distinct().count()
    )


def test_large_mixed_date_partitions_are_written_without_shuffle_or_sort(
    spark, target, monkeypatch
):
    date_col = date_add(lit(MARCH_1), (col("id") % 40).cast("int"))
    columns = {field.name: lit(None).cast(field.dataType) for field in EXPORT}
    columns |= {
        "event_date": date_format(date_col, "yyyyMMdd"),
        "event_timestamp": col("id"),
    }
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        writes.append(
            (get_physical_plan(writer._df), int(spark.conf.get(OPEN_FILES_SETTING)))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    shards = ShardFolder(spark, target)
    shards.add(spark.range(400_000, numPartitions=2).withColumns(columns))

    [(plan, max_open_files)] = writes
    assert "Exchange" not in plan and max_open_files > 40
    counts_df = shards.read_matching().groupBy("shard").count()
    assert_rows_equal(counts_df.select("count"), [[10_000]] * 40)


def test_unsorted_writes_preserves_session_config(spark):
    with pytest.raises(OSError), unsorted_writes(spark):
        raise OSError
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with settings(spark, {OPEN_FILES_SETTING: "0"}):
        with unsorted_writes(spark):
            assert spark.conf.get(OPEN_FILES_SETTING) == "0"
        assert spark.conf.get(OPEN_FILES_SETTING, None) == "0"


def test_glob_pattern_selects_matching_shards(shards):
    actual_df = shards.read_matching("events_2024013?").select("shard").distinct()
    assert_rows_equal(actual_df, [["events_20240130"], ["events_20240131"]])
    assert shards.read_matching("events_1999*").isEmpty()


@pytest.mark.parametrize("pattern", ["", "/events_*"])
def test_date_range_filter_prunes_shards(spark, export, shards, pattern):
    filtered_df = filter_date_range(
        read_export(spark, shards.path + pattern), date(2024, 2, 29), MARCH_1
    )
    with unreadable(
        *(f"{shards.path}/events_{day}" for day in (20240228, 20240302, "undated"))
    ):
        assert_frames_equal(
            filtered_df.drop("shard"),
            export.filter("event_date IN ('20240229', '20240301')"),
        )


def test_pseudonymization_preserves_daily_metrics(spark, export, shards, target):
    # Dummy secret, used only in this test.
    write_pseudonymized(
        spark, shards.path, target, "a test secret", min_city_visitors=3
    )
    pseudonymized_df = spark.read.parquet(target)
    assert (
        pseudonymized_df.schema == EXPORT
        and pseudonymized_df.filter("user_pseudo_id = 'shared'").isEmpty()
    )
    assert_frames_equal(
        *(
            daily_metrics_from_events(flatten_events(df))
            for df in (pseudonymized_df, export)
        )
    )
    null_flags = [
        isnull(name) for name in ("event_params", "ecommerce", "geo", "geo.city")
    ]
    assert_frames_equal(pseudonymized_df.select(null_flags), export.select(null_flags))


def test_screening_preserves_all_rows_and_accepted_rows_pass_strict_build(
    spark, export, target
):
    screen_export(export, target)
    screened_path = f"{target}/{SCREENED_EVENTS}"
    assert_frames_equal(read_export(spark, screened_path).select(EXPORT.names), export)
    assert (
        spark.read.parquet(f"{screened_path}/verdict=quarantined")
        .filter("size(faults) = 0")
        .isEmpty()
    )
    accepted_df = read_export(spark, f"{screened_path}/verdict=accepted")
    assert sessions(flatten_events(accepted_df, strict=True), strict=True).collect()


def test_screening_uses_concurrent_writers_instead_of_sorting(
    spark, export, target, monkeypatch
):
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        writes.append(
            (get_physical_plan(writer._df), int(spark.conf.get(OPEN_FILES_SETTING)))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    spark.conf.unset(OPEN_FILES_SETTING)
    screen_export(export, target)

    [(plan, max_open_files)] = writes
    # A task falls back to sorting its remaining rows once it reaches the open file limit.
    assert "Exchange" not in plan and "Sort" not in plan and max_open_files > 2
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_screening_partitions_interleaved_null_and_duplicate_rows_by_verdict(
    spark, target
):
    events = [
        event(),
        event(None),
        event(visitor=None, event_params=None),
        event(event_date=""),
    ]
    counts_df = screen_export(create_export_df(spark, events * 2).coalesce(1), target)
    assert_rows_equal(counts_df, [(MARCH_1, 8, 2, 2, 0, 2, 2, 0, 4)])
    screened_df = spark.read.parquet(f"{target}/{SCREENED_EVENTS}").select(
        "verdict", "faults"
    )
    accepted = [("accepted", []), ("accepted", ["no_visitor", "no_session"])]
    quarantined = [("quarantined", ["no_name"]), ("quarantined", ["bad_date"])]
    assert_rows_equal(screened_df, (accepted + quarantined) * 2)


def test_screening_reports_all_missing_or_mistyped_fields(export, target):
    invalid_df = export.withColumns(
        {"event_timestamp": lit("noon"), "geo": col("geo").dropFields("city")}
    )
    message = "event_timestamp is string, expected bigint; geo.city is missing"
    with pytest.raises(SchemaError, match=message):
        screen_export(invalid_df, target)
