"""End-to-end tests that run the CLI commands in typical workflow order."""

import json

import pytest

from footfall import cli
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.shop import event, purchase, write_export


@pytest.fixture
def footfall(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


def test_pipeline_from_json_ingestion_to_corrections_and_reports(
    spark, footfall, tmp_path, target, capsys
):
    purchases = [purchase("T1", visitor="stays"), purchase("T2", visitor="leaves")]
    jsonl_path = tmp_path / "events.json"
    jsonl_path.write_text(
        "\n".join(json.dumps({**row, "received_at": None}) for row in purchases)
    )
    assert footfall(f"ingest --lines {jsonl_path} --target {target}") == 0
    assert footfall(f"shard --export {target}/raw_events --target {target}/shards") == 0
    assert (
        footfall(f"run --export {target}/shards --target {target} --as-of 2024-03-02")
        == 0
    )
    assert json.loads(capsys.readouterr().out)["status"] == "succeeded"

    reexport_path = write_export(
        tmp_path / "newer.parquet", [*purchases, purchase("T3", 5.0), event(None)]
    )
    path_args = f"--export {reexport_path} --target {target}"
    assert footfall(f"backfill {path_args} --first 2024-03-01 --last 2024-03-01") == 0
    assert footfall(f"check {path_args}") == cli.EXIT_CHECK_FAILED
    assert (
        footfall(f"sync {path_args} --shards {target}/shards --first 2024-03-01") == 0
    )
    assert footfall(f"audit {path_args} --as-of 2024-03-02 --first 2024-03-01") == 0
    assert spark.read.parquet(f"{target}/audit_findings").isEmpty()
    assert footfall(f"publish {path_args} --namespace by_command") == 0

    requests_path = write_export(
        tmp_path / "requests.parquet", [event(visitor="leaves")]
    )
    assert footfall(f"erase --requests {requests_path} --target {target}") == 0
    assert footfall(f"reports --target {target}") == 0
    remaining_df = spark.table("by_command.transactions")
    assert_rows_equal(remaining_df.select("transaction_id"), [["T1"], ["T3"]])
    assert_rows_equal(spark.read.parquet(f"{target}/reports/total_revenue"), [[15.0]])


def test_pseudonymized_and_screened_events_can_be_streamed(
    spark, footfall, tmp_path, target
):
    purchases = [purchase("T1"), purchase("T2", event_date="")]
    export_path = write_export(tmp_path / "export.parquet", purchases)
    secret_path = tmp_path / "secret"
    output_path = tmp_path / "copy"
    secret_path.write_text("made up for the test")
    assert (
        footfall(
            f"pseudonymize --export {export_path} --target {output_path} --secret-file {secret_path}"
        )
        == 0
    )
    assert footfall(f"screen --export {output_path} --target {target}") == 0
    accepted_path = f"{target}/screened_events/verdict=accepted"
    assert (
        footfall(f"stream hourly_revenue --export {accepted_path} --target {target}")
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{target}/hourly_revenue").select("revenue_usd"), [[10.0]]
    )


def test_lists_and_runs_named_queries(spark, footfall, odd_data, target, capsys):
    assert footfall("list") == 0
    assert "The ten most purchased items" in capsys.readouterr().out
    assert footfall(f"query report_top_items --data {odd_data} --output {target}") == 0
    assert_matches_sql(spark.read.parquet(target), odd_data, "top_items")
