"""Named queries that load a data directory's raw inputs into scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from footfall.marts.staging import flatten_events
from footfall.sources.export import ShardFolder, read_export, shard_inventory
from footfall.sources.inputs import input_path, read_input
from footfall.sources.json_lines import LineLoader
from footfall.sources.pseudonyms import write_pseudonymized
from footfall.sources.scratch import new_scratch_dir


def read_daily_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export as daily shards, read them back as one table and summarize each shard."""
    shards = ShardFolder(spark, new_scratch_dir(spark))
    shards.add(read_input(spark, data_dir, "event_export"))
    return shard_inventory(shards.read_matching())


def ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON lines as typed events, quarantine invalid lines and return each line's status."""
    loader = LineLoader(spark, new_scratch_dir(spark))
    loader.load(read_input(spark, data_dir, "event_lines"))
    return loader.outcomes()


def pseudonymize_export(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    secret: str = "trial:",
) -> DataFrame:
    """Copy the export with IDs hashed, query strings stripped and rare cities suppressed."""
    destination = destination or new_scratch_dir(spark)
    write_pseudonymized(
        spark, input_path(data_dir, "event_export"), destination, secret
    )
    param_count = array_size("event_params").cast("long").alias("parameter_entries")
    return flatten_events(
        read_export(spark, destination), extra=["user_id", param_count]
    ).select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "user_id",
        "ga_session_id",
        "transaction_id",
        "page_location",
        "page_referrer",
        "country",
        "city",
        "parameter_entries",
    )
