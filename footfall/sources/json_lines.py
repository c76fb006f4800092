"""Load JSON Lines exports into a typed raw events table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    now,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from footfall.functions.dates import parse_event_date
from footfall.functions.json_values import (
    is_json_object,
    parse_untyped,
    to_typed_struct,
)
from footfall.functions.nulls import all_not_null
from footfall.functions.parameters import get_int_parameter, get_string_parameter
from footfall.operators.calendar import collect_distinct_dates
from footfall.sources.parquet import repartition_for_write, read_folder, read_partitions
from footfall.sources.schema import EVENT_LINES, EXPORT, RAW_EVENT
from footfall.sources.scratch import materialize

LOADED = "loaded"
LINE_KEY = ["file_name", "line_id"]

LOADED_EVENTS = StructType([*(EVENT_LINES[name] for name in LINE_KEY), *EXPORT.fields])
QUARANTINED_LINES = StructType(
    [*EVENT_LINES.fields, StructField("status", StringType())]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into one row per line, with its file path and 1-based line number.

    Large files are read in blocks. Lines are numbered within each block, so the per-file
    cumulative sum only runs over the blocks' line counts.
    """
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("payload"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        lines.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "file_name", "block", (cumulative_lines - col("last_place")).alias("offset")
        )
    )
    joined = lines.join(offsets, ["file_name", "block"])
    return joined.withColumn("line_id", expr("place + offset")).select(
        EVENT_LINES.names
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `status` column and a typed `event` struct, which is null unless status is `loaded`.

    The status is the first that applies: not_object, bad_type, bad_date, incomplete, loaded.
    """
    parse_error = when(is_json_object(col("payload")), "bad_type").otherwise(
        "not_object"
    )
    status = (
        when(col("event").isNull(), parse_error)
        .when(parse_event_date(col("event.event_date")).isNull(), "bad_date")
        .when(~all_not_null("event.event_timestamp", "event.event_name"), "incomplete")
        .otherwise(LOADED)
    )
    return (
        lines.withColumn("parsed", parse_untyped(col("payload"), RAW_EVENT))
        .withColumn("event", to_typed_struct(col("parsed"), RAW_EVENT))
        .withColumn("status", status)
        .withColumn("event", when(col("status") == LOADED, col("event")))
        .drop("parsed")
    )


class LineLoader:
    """Loads JSON lines into the `raw_events` and `quarantine/event_lines` tables.

    `raw_events` follows the export schema, with `received_at` set to the load time, so the daily
    run can read it.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._spark = spark
        self.events_path = f"{target}/raw_events"
        self.quarantine_path = f"{target}/quarantine/event_lines"

    def load(self, lines: DataFrame) -> None:
        """Append lines that are not stored yet, so loads are idempotent and resumable."""
        is_loaded = col("status") == LOADED
        parsed = parse_lines(_ensure_parallelism(lines))
        parsed = materialize(
            parsed.withColumn("payload", when(~is_loaded, col("payload")))
        )
        self._append_events(parsed.filter(is_loaded).select(*LINE_KEY, "event.*"))

        rejected = parsed.filter(~is_loaded).join(
            self.quarantined(), LINE_KEY, "left_anti"
        )
        rejected = rejected.select(QUARANTINED_LINES.names).hint("rebalance")
        rejected.write.parquet(self.quarantine_path, mode="append")

    def events(self) -> DataFrame:
        """Return all loaded events with their source file and line number."""
        return read_folder(self._spark, LOADED_EVENTS, self.events_path)

    def quarantined(self) -> DataFrame:
        """Return all quarantined lines with their payload and rejection reason."""
        return read_folder(self._spark, QUARANTINED_LINES, self.quarantine_path)

    def outcomes(self) -> DataFrame:
        """Return each stored line's status, plus the main event fields for loaded lines."""
        loaded = self.events().select(
            "line_id",
            lit(LOADED).alias("status"),
            parse_event_date(col("event_date")).alias("event_date"),
            timestamp_micros("event_timestamp").alias("event_timestamp"),
            "event_name",
            "user_pseudo_id",
            get_int_parameter("ga_session_id").alias("ga_session_id"),
            get_string_parameter("page_title").alias("page_title"),
            col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
            coalesce(array_size("items"), lit(0)).cast("bigint").alias("item_entries"),
        )
        rejected = self.quarantined().select("line_id", "status")
        return loaded.unionByName(rejected, allowMissingColumns=True)

    def _append_events(self, events: DataFrame) -> None:
        """Append new events, deduplicating against only the date partitions in the batch."""
        dates = collect_distinct_dates(events)
        stored = read_partitions(
            self._spark, LOADED_EVENTS, self.events_path, "event_date", dates
        )
        new_events = events.join(stored, LINE_KEY, "left_anti").withColumn(
            "received_at", now()
        )
        writer = repartition_for_write(new_events, "event_date").write
        writer.parquet(self.events_path, mode="append", partitionBy="event_date")


def _ensure_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition to use all cores if needed, since parsing costs far more than a shuffle."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores) if lines.rdd.getNumPartitions() < cores else lines
