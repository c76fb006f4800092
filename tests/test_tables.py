"""Tests for partitioned tables and merges, including recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from footfall.marts.catalog import TRANSACTIONS, MartStore
from footfall.plans.merging import MergeConflictError, MergeRules, merge_into
from footfall.sources.files import Files
from footfall.sources.tables import DatePartitionedTable, MissingTableError
from tests.compare import assert_rows_equal, make_df
from tests.shop import get_parquet_mtimes, purchase, create_staged_df

TABLE_SCHEMA = "event_date DATE, name STRING"
FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))
ROWS = [(FIRST, "a"), (SECOND, "b"), (None, "c")]


@pytest.fixture
def table(spark, target):
    seeded_table = DatePartitionedTable(
        spark, f"{target}/table", StructType.fromDDL(TABLE_SCHEMA), ("name",)
    )
    seeded_table.replace(make_df(spark, ROWS, TABLE_SCHEMA))
    return seeded_table


def test_replace_drops_partitions_missing_from_input(spark, table):
    table.replace(make_df(spark, [(THIRD, "d")], TABLE_SCHEMA))
    assert_rows_equal(table.read(), [(THIRD, "d")])


def test_read_scans_only_requested_partitions(table):
    pruned_df = table.read([FIRST, THIRD, None])
    assert_rows_equal(pruned_df, [(FIRST, "a"), (None, "c")])
    assert len(pruned_df.inputFiles()) == 2
    assert set(table.dates()) == {FIRST, SECOND, None}


def test_replace_dates_clusters_rows_and_preserves_other_partitions(
    spark, table, target
):
    mtimes_before = get_parquet_mtimes(f"{table.path}/event_date={FIRST}")
    table.replace_dates(
        make_df(spark, [(SECOND, name) for name in "zxy"], TABLE_SCHEMA), [None, THIRD]
    )
    assert_rows_equal(table.read(), [(FIRST, "a"), *((SECOND, name) for name in "xyz")])
    assert get_parquet_mtimes(f"{table.path}/event_date={FIRST}") == mtimes_before
    (output_file,) = Path(table.path, f"event_date={SECOND}").glob("*.parquet")
    assert pq.read_table(output_file)["name"].to_pylist() == list("xyz")
    assert not get_parquet_mtimes(f"{target}/_staging")


@pytest.mark.parametrize(
    "change", [DatePartitionedTable.replace, DatePartitionedTable.replace_dates]
)
def test_staging_failure_leaves_table_unchanged(spark, table, change):
    failing_df = make_df(spark, ROWS, TABLE_SCHEMA).withColumn(
        "name", raise_error("name").cast("string")
    )
    with pytest.raises(PySparkException):
        change(table, failing_df, change_id="broken")
    assert table.last_change() is None
    assert_rows_equal(table.read(), ROWS)


def test_change_stays_committed_when_publish_is_interrupted(spark, table):
    def corrupt_and_interrupt():
        # Corrupt the files to simulate an interrupted copy.
        for file in Path(table.path, f"event_date={FIRST}").glob("*.parquet"):
            file.write_text("half a file")
        raise InterruptedError

    new_rows = [(FIRST, "x"), (THIRD, "y")]
    with pytest.raises(InterruptedError):
        table.replace_dates(
            make_df(spark, new_rows, TABLE_SCHEMA),
            [SECOND],
            "stopped",
            corrupt_and_interrupt,
        )
    assert table.last_change() == "stopped"
    assert_rows_equal(table.read(), [*new_rows, (None, "c")])

    table.publish()
    published_df = spark.read.parquet(table.path).select("event_date", "name")
    assert_rows_equal(published_df, [*new_rows, (None, "c")])


def test_missing_staged_data_fails_read_and_publish(spark, table):
    pending_state = {"staged_in": "gone", "staged_dates": [str(FIRST)]}
    Files(spark).write_json(f"{table.path}/_state.json", pending_state)
    for operation in (table.read, table.publish):
        with pytest.raises(MissingTableError, match="are gone"):
            operation()


def test_uncommitted_initial_write_is_treated_as_missing_table(spark, target):
    make_df(spark, ROWS, TABLE_SCHEMA).write.partitionBy("event_date").parquet(target)
    with pytest.raises(MissingTableError):
        DatePartitionedTable(spark, target, StructType.fromDDL(TABLE_SCHEMA)).read()


@pytest.mark.parametrize(
    "draft, expected", [('{"done": true}', {"done": True}), ('{"do', None)]
)
def test_read_json_falls_back_to_draft_only_if_complete(
    spark, tmp_path, draft, expected
):
    (tmp_path / "note.json.draft").write_text(draft)
    assert Files(spark).read_json(f"{tmp_path}/note.json") == expected


def test_conflicts_fail_strict_merge_and_are_otherwise_quarantined_once(spark, target):
    marts = MartStore(spark, target)
    columns = ["transaction_id", "revenue_usd"]
    marts.table(TRANSACTIONS).replace(
        TRANSACTIONS.build(create_staged_df(spark, [purchase("T1", 1.0)]))
    )
    purchases = [purchase("T1", 2.0), purchase("T1", 2.0), purchase("T2", 3.0)]
    source_df = TRANSACTIONS.build(create_staged_df(spark, purchases))

    mtimes_before = get_parquet_mtimes(target)
    with pytest.raises(MergeConflictError, match="T1"):
        merge_into(
            marts, TRANSACTIONS, source_df, "strict run", MergeRules(strict=True)
        )
    assert get_parquet_mtimes(target) == mtimes_before

    for _ in range(2):
        merge_into(marts, TRANSACTIONS, source_df, "run")
    assert_rows_equal(
        marts.read(TRANSACTIONS).select(columns), [("T1", 1.0), ("T2", 3.0)]
    )
    quarantined_df = marts.quarantine(TRANSACTIONS).read()
    assert_rows_equal(
        quarantined_df.select(*columns, "run_id"), [("T1", 2.0, "run")] * 2
    )
