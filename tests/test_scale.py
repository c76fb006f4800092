"""Scalability tests for column pruning, predicate pushdown, shuffles and data skew."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, spark_partition_id

from footfall.analytics.breakdowns import SEGMENT_DIMENSIONS, aggregate_visitor_segments
from footfall.analytics.queries import automated_traffic, revenue_attribution
from footfall.marts.purchases import transactions
from footfall.marts.sessions import funnel, sessions
from footfall.marts.staging import read_staged
from footfall.operators import joins
from footfall.operators.joins import lookup_side, with_group_aggregates
from footfall.operators.ordered import SlicedWindow
from footfall.reports import queries as reports
from footfall.sources.export import stream_export
from footfall.sources.inputs import input_path
from footfall.sources.parquet import repartition_for_write
from footfall.sources.scratch import materialize, new_scratch_dir, get_checkpoint_dir
from footfall.streaming.monitors import HOURLY_REVENUE
from tests.compare import (
    assert_matches_sql,
    assert_frames_equal,
    get_physical_plan,
    settings,
)

UNOPTIMIZED_SHUFFLE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def staged(spark, sample_data):
    return read_staged(spark, sample_data)


def largest_task_share(df):
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    row_counts = [row[1] for row in partition_stats.collect()]
    return max(row_counts) / sum(row_counts)


def test_staging_is_single_codegen_projection(staged):
    plan = get_physical_plan(staged)
    assert plan.count("FileScan") == 1 and "*(1) Project" in plan
    assert not re.search("Exchange|Join|Python|lambdafunction", plan)


def test_transactions_push_down_filter_and_avoid_shuffle(staged):
    plan = get_physical_plan(transactions(staged))
    assert "EqualTo(event_name,purchase)" in plan and "Exchange" not in plan
    assert not re.search("items|string_value|city", plan.partition("ReadSchema")[2])


def test_funnel_prunes_columns_and_extracts_session_id_once(staged):
    plan = get_physical_plan(funnel(staged))
    assert plan.count("Exchange") == 1 and plan.count("key, ga_session_id)") == 1
    assert plan.partition("ReadSchema: ")[2].strip() == (
        "struct<event_date:string,event_name:string,user_pseudo_id:string,"
        "event_params:array<struct<key:string,value:struct<int_value:bigint>>>>"
    )


def test_sessions_partially_aggregate_before_sort_or_shuffle(staged):
    first_stage = get_physical_plan(sessions(staged)).rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_reports_use_single_scan_and_top_k_sort(spark, sample_data):
    assert (
        get_physical_plan(reports.report_purchase_funnel(spark, sample_data)).count(
            "FileScan"
        )
        == 1
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.report_top_items(spark, sample_data)
    )


def test_stream_pushes_down_filter_and_prunes_columns(spark, odd_data, target):
    export_df = stream_export(spark, input_path(odd_data, "event_export"))
    stream = HOURLY_REVENUE.start(export_df, target)
    stream.awaitTermination()
    plan = get_physical_plan(stream)
    assert "EqualTo(event_name,purchase)" in plan and "event_params" not in plan


def test_hot_key_is_distributed_across_tasks(spark):
    df = spark.range(20_000).withColumn("key", lit("hot")).checkpoint()
    window = SlicedWindow(["key"], floor(col("id") / 100), ["id"])
    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF):
        assert (
            largest_task_share(with_group_aggregates(df, ["key"], "id", n=count("*")))
            < 0.25
        )
        assert largest_task_share(window.running_totals(df, total=col("id"))) < 0.25


@pytest.fixture
def shared_cookie(spark, monkeypatch):
    """Yield skewed sessions (1/3 share a visitor ID, 1/3 have none) with broadcasts disabled."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    visitor_expr = (
        "CASE id % 3 WHEN 0 THEN 'shared' WHEN 1 THEN string(id) END AS user_pseudo_id"
    )
    segment_exprs = [
        f"pmod(hash(id, {i}), 5) AS {name}" for i, name in enumerate(SEGMENT_DIMENSIONS)
    ]
    with settings(
        spark,
        {**UNOPTIMIZED_SHUFFLE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"},
    ):
        yield spark.range(30_000).selectExpr(
            "id", visitor_expr, "true AS is_bounced", *segment_exprs
        )


@pytest.mark.parametrize("how", ["left_semi", "left"])
def test_join_splits_hot_keys_when_lookup_exceeds_broadcast_limit(shared_cookie, how):
    lookup_df = shared_cookie.filter("id < 29000").groupBy("user_pseudo_id").count()
    joined_df = joins.join_skewed(
        shared_cookie, lookup_df, ["user_pseudo_id"], how, spread_by="id"
    )
    assert largest_task_share(joined_df) < 0.2
    assert_frames_equal(joined_df, shared_cookie.join(lookup_df, "user_pseudo_id", how))


def test_shared_cookie_does_not_skew_segment_cube(shared_cookie):
    assert largest_task_share(aggregate_visitor_segments(shared_cookie)) < 0.2


@pytest.mark.usefixtures("shared_cookie")
def test_skew_joins_match_reference_sql(spark, odd_data):
    assert_matches_sql(
        automated_traffic(spark, odd_data), odd_data, "automated_visitor_days"
    )
    assert_matches_sql(
        revenue_attribution(spark, odd_data), odd_data, "attributed_revenue"
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark):
    df = spark.range(3_000_000, numPartitions=8).withColumn("day", least("id", lit(1)))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        assert repartition_for_write(df, "day").rdd.getNumPartitions() >= 4


def test_lookup_is_broadcast_only_within_size_limit(spark):
    df = spark.range(1000)
    with settings(spark, UNOPTIMIZED_SHUFFLE_CONF):
        assert "Broadcast" in get_physical_plan(df.join(lookup_side(df), "id"))
        assert "Broadcast" not in get_physical_plan(df.join(lookup_side(df, 100), "id"))


def test_materialize_coalesces_small_checkpoint_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    materialized_df = materialize(spark.range(100).repartition(4 * cores))
    assert (
        materialized_df.rdd.getNumPartitions() == 2 * cores
        and materialized_df.count() == 100
    )


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
