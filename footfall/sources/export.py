"""Access the raw event export as a single table, daily shards or a file stream."""

import fnmatch
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    concat,
    count,
    count_distinct,
    lit,
    regexp_extract,
    spark_partition_id,
    timestamp_micros,
    when,
)

from footfall.functions.aggregates import sum_or_zero
from footfall.functions.dates import parse_event_date
from footfall.sources.files import Files
from footfall.sources.parquet import (
    repartition_for_write,
    empty_frame,
    estimate_bytes,
    overwrite,
    partition_folder,
    list_partition_values,
    create_reader,
    unsorted_writes,
)
from footfall.sources.schema import EXPORT

SHARD_PREFIX = "events_"
UNDATED_SHARD = f"{SHARD_PREFIX}undated"

# Extracts the shard name from a file path.
_SHARD_PATH_PATTERN = rf"[/=]({SHARD_PREFIX}[0-9]{{8}}|{UNDATED_SHARD})/[^/]*$"

# Repartition by shard only if tasks would average more than FILES_PER_TASK files with fewer than
# ROWS_PER_FILE rows each. Shuffled events are about five times as large as in Parquet.
FILES_PER_TASK = 16
ROWS_PER_FILE = 5_000

# Micro-batch size for processing a backlog, so a failure reprocesses at most one batch.
STREAM_BATCH_BYTES = 100 * 1024**3


def read_export(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files, directories or globs such as `raw/events_*` with the declared schema.

    Rows from a directory named like `events_20240301` get that name in the `shard` column, which
    lets `filter_date_range` prune files without opening them. Other rows get an empty string.
    """
    events = create_reader(spark, EXPORT).parquet(*paths)
    if not estimate_bytes(events):
        # Non-partition subdirectories need recursive lookup, which disables partition discovery.
        events = (
            create_reader(spark, EXPORT)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
    shard = regexp_extract("_metadata.file_path", _SHARD_PATH_PATTERN, 1)
    return events.withColumn("shard", shard)


def stream_export(
    spark: SparkSession, path: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files at or below `path`, processing each file once."""
    reader = spark.readStream.schema(EXPORT)
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    ).parquet(path)


def filter_date_range(
    export: DataFrame, first: date, last: date = date.max
) -> DataFrame:
    """Filter to events with a valid date between `first` and `last`, inclusive.

    yyyyMMdd strings sort chronologically, so the bounds are compared as strings. This enables
    Parquet predicate pushdown and shard pruning, which filtering on a parsed date would not.
    """
    if "shard" in export.columns:
        shard = col("shard")
        export = export.filter(
            (shard == "") | shard.between(shard_name(first), shard_name(last))
        )
    raw_date, (low, high) = col("event_date"), (
        _format_export_date(day) for day in (first, last)
    )
    return export.filter(
        raw_date.between(low, high) & parse_event_date(raw_date).isNotNull()
    )


def require_valid_dates(export: DataFrame) -> None:
    """Raise on any unparseable date, which `filter_date_range` would silently drop."""
    raw_dates = export.select("event_date").distinct()
    raw_dates.select(F.max(parse_event_date(col("event_date"), strict=True))).first()


@dataclass(frozen=True)
class ShardFolder:
    """An export stored as one `events_<date>` directory per day, plus one for unparseable dates."""

    spark: SparkSession
    path: str

    def add(self, export: DataFrame) -> None:
        """Write events to new shards, which must not exist yet. Each shard is added atomically.

        Events are written directly from the scan, without a shuffle or a sort, unless that would
        produce many small files.
        """
        sharded = export.select(*EXPORT.names, _event_shard_name().alias("shard"))
        if _is_fragmented(sharded):
            sharded = repartition_for_write(sharded, "shard")
        files = Files(self.spark)
        with files.work_folder(f"{self.path}/_staging") as name:
            staging_path = f"{self.path}/_staging/{name}/shards"
            with unsorted_writes(self.spark):
                sharded.write.partitionBy("shard").parquet(staging_path)
            for shard in list_partition_values(self.spark, staging_path, "shard"):
                files.move(
                    partition_folder(staging_path, "shard", shard),
                    f"{self.path}/{shard}",
                )

    def replace(self, day: date, events: DataFrame) -> None:
        """Overwrite the shard for `day` with `events`."""
        overwrite(events.select(EXPORT.names), f"{self.path}/{shard_name(day)}")

    def dates(self) -> list[date]:
        """List the dates that have a shard."""
        names = self._names(SHARD_PREFIX + "[0-9]" * 8)
        return [date.fromisoformat(name.removeprefix(SHARD_PREFIX)) for name in names]

    def read(self, dates: Iterable[date]) -> DataFrame:
        """Read the shards for `dates` into one DataFrame, skipping missing shards."""
        return self._read(set(map(shard_name, dates)).intersection(self._names("*")))

    def read_matching(self, pattern: str = f"{SHARD_PREFIX}*") -> DataFrame:
        """Read the shards whose names match a glob pattern (`*`, `?`) into one DataFrame."""
        return self._read(self._names(pattern))

    def _names(self, pattern: str) -> list[str]:
        return sorted(fnmatch.filter(Files(self.spark).names_in(self.path), pattern))

    def _read(self, names: Iterable[str]) -> DataFrame:
        if paths := [f"{self.path}/{name}" for name in names]:
            return read_export(self.spark, *paths)
        return empty_frame(self.spark, EXPORT).withColumn("shard", lit(""))


def shard_name(day: date) -> str:
    """Return the shard name for a date."""
    return SHARD_PREFIX + _format_export_date(day)


def shard_inventory(shards: DataFrame) -> DataFrame:
    """Return counts and timestamp ranges per shard, to verify that an export copy is complete."""
    return shards.groupBy("shard").agg(
        count("*").alias("events"),
        sum_or_zero(array_size("event_params")).alias("parameter_entries"),
        sum_or_zero(array_size("items")).alias("item_entries"),
        timestamp_micros(F.min("event_timestamp")).alias("first_event_ts"),
        timestamp_micros(F.max("event_timestamp")).alias("last_event_ts"),
    )


def _is_fragmented(sharded: DataFrame) -> bool:
    """Return whether the current partitioning would write many small files beyond one per shard."""
    file_rows = sharded.groupBy(spark_partition_id().alias("task"), "shard").count()
    max_files = count_distinct("shard") + FILES_PER_TASK * count_distinct("task")
    return file_rows.agg(
        (count("*") > max_files) & (avg("count") < ROWS_PER_FILE)
    ).first()[0]


def _format_export_date(day: date) -> str:
    return day.isoformat().replace("-", "")


def _event_shard_name() -> Column:
    raw_date = col("event_date")
    has_valid_date = parse_event_date(raw_date).isNotNull()
    return when(has_valid_date, concat(lit(SHARD_PREFIX), raw_date)).otherwise(
        UNDATED_SHARD
    )
