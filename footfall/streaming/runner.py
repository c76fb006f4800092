"""Incremental table maintenance from the event stream, with exact results despite late events.

Events arrive up to days late and none may be dropped, so no watermark could ever evict entries from
Spark's state store. State is stored in Parquet instead, as partial aggregates per date and key.
Large dates are split into buckets with a bounded number of keys, and a micro-batch reads and
rewrites only the buckets containing its keys. The cost of a late event is therefore independent of
the size of its date partition and the length of the history.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.dates import parse_event_date
from footfall.functions.events import has_event_name
from footfall.marts.staging import flatten_events
from footfall.sources.parquet import empty_frame
from footfall.sources.schema import EXPORT
from footfall.sources.scratch import materialize
from footfall.sources.tables import DatePartitionedTable
from footfall.streaming.buckets import BUCKET, BucketedTable, Bucketing

STAGED_EVENTS = "staged_events"

# A date's bucket count is doubled whenever its buckets exceed this many keys.
KEYS_PER_BUCKET = 100_000


@dataclass(frozen=True, kw_only=True)
class LiveTable:
    """A table that is updated incrementally from the event stream.

    `reduce` turns staged events into partial aggregates per `date_column` and `key`, and `merge`
    combines them across batches. `finish` turns the partial aggregates of complete buckets into
    output rows. If the output aggregates across keys, `finish` returns per-bucket subtotals
    instead, and `total` sums them per date. `hour` is passed to `Bucketing`.

    Spark cannot push column pruning or filters from inside `foreachBatch` down to the scan, so each
    table declares the staged `columns` it needs and, unless it needs all events, the `event_names`.
    """

    name: str
    columns: tuple[str, ...]
    event_names: tuple[str, ...] = ()
    date_column: str
    key: tuple[str, ...]
    hour: str = "NULL"
    reduce: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]
    total: Callable[[DataFrame], DataFrame] | None = None
    cluster_by: tuple[str, ...] = ()
    keys_per_bucket: int = KEYS_PER_BUCKET

    def start(
        self, export: DataFrame, target: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that updates the table from the export stream.

        With a trigger `interval` such as "5 minutes", the query keeps running. Otherwise it stops
        after processing all available data.
        """
        events_df = (
            export.filter(has_event_name(*self.event_names))
            if self.event_names
            else export
        )
        staged_df = flatten_events(events_df).select(*self.columns)
        writer = staged_df.writeStream.foreachBatch(
            partial(self.apply_batch, target=target)
        )
        return _with_checkpoint(writer, target, self.name, interval).start()

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Read the stored table, or return an empty DataFrame if no event has affected it yet."""
        df = self._finished(
            self._bucketing.assign(self.reduce(_empty_staged_events(spark)), {}), {}
        )
        if self.total:
            return self._totals_table(self.total(df), target).read_or_empty()
        return self._finished_table(df, target).read_or_empty().drop(BUCKET)

    def apply_batch(self, staged_df: DataFrame, batch_id: int, target: str) -> None:
        """Merge one micro-batch into the table idempotently.

        The state is committed last and atomically, so a replay repeats exactly the same writes.
        """
        reduced_df = self.reduce(staged_df)
        bucketing = self._bucketing
        label = f"batch {batch_id}"
        path = f"{_state_folder(target, self.name)}/partials"
        schema = bucketing.assign(reduced_df, {}).schema
        state = BucketedTable(
            staged_df.sparkSession, path, schema, date_column=self.date_column
        )
        state.publish()
        if state.last_change() == label:
            return
        incoming_df = materialize(reduced_df)
        bucket_counts = state.bucket_counts(bucketing.days(incoming_df))
        if not bucket_counts:
            return

        partials_df = bucketing.assign(incoming_df, bucket_counts)
        partitions = set()
        if state.exists():
            partitions = set(bucketing.cells(partials_df))
            merged_df = self.merge(
                state.read(partitions).drop(BUCKET).unionByName(incoming_df)
            )
            partials_df = materialize(bucketing.assign(merged_df, bucket_counts))
        rebucketed = set()
        while factors := bucketing.growth(partials_df, self.keys_per_bucket):
            rebucketed.update(state.cells(factors))
            bucket_counts |= {
                day: bucket_counts[day] * factor for day, factor in factors.items()
            }
            full_dates_df = partials_df.unionByName(
                state.read_or_empty(rebucketed - partitions)
            )
            partials_df = bucketing.assign(full_dates_df, bucket_counts)
            partitions = partitions | rebucketed

        self._update(
            self._finished(partials_df, bucket_counts),
            rebucketed,
            bucket_counts,
            target,
        )
        if state.exists():
            state.replace_dates(partials_df, rebucketed, label)
        else:
            state.replace(partials_df, label)

    def _finished(
        self, partials_df: DataFrame, bucket_counts: dict[str, int]
    ) -> DataFrame:
        df = self.finish(partials_df)
        return df if self.total else self._bucketing.assign(df, bucket_counts)

    def _update(
        self, df: DataFrame, rebucketed: set[str], days: Iterable[str], target: str
    ) -> None:
        """Write the affected buckets' output rows and, for subtotals, recompute the date totals."""
        table = self._finished_table(df, target)
        table.overwrite_dates(
            df, rebucketed and rebucketed - set(self._bucketing.cells(df))
        )
        if self.total:
            totals_df = self.total(table.read(table.cells(days)))
            self._totals_table(totals_df, target).overwrite_dates(totals_df)

    def _finished_table(self, df: DataFrame, target: str) -> BucketedTable:
        subtotals_path = f"{_state_folder(target, self.name)}/subtotals"
        path, few_rows = (
            (subtotals_path, True) if self.total else (f"{target}/{self.name}", False)
        )
        layout = self.cluster_by, self.date_column, few_rows
        return BucketedTable(df.sparkSession, path, df.schema, *layout)

    def _totals_table(self, df: DataFrame, target: str) -> DatePartitionedTable:
        path = f"{target}/{self.name}"
        spark = df.sparkSession
        return DatePartitionedTable(
            spark, path, df.schema, date_column=self.date_column, few_rows=True
        )

    @property
    def _bucketing(self) -> Bucketing:
        return Bucketing(self.date_column, self.key, self.hour)


def start_staging(
    export: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume the query that appends flattened export events to `staged_events`.

    The output is partitioned by `event_day`, the parsed date, because `event_date` must keep its
    original string value.
    """
    event_day = parse_event_date(col("event_date")).alias("event_day")
    staged_df = flatten_events(export, extra=[event_day])
    writer = staged_df.writeStream.format("parquet").partitionBy("event_day")
    return _with_checkpoint(writer, target, STAGED_EVENTS, interval).start(
        f"{target}/{STAGED_EVENTS}"
    )


def read_staging(spark: SparkSession, target: str) -> DataFrame:
    """Read the staged events from all committed batches, including `event_day`."""
    schema = f"{_empty_staged_events(spark).schema.toDDL()}, event_day DATE"
    return spark.read.schema(schema).parquet(f"{target}/{STAGED_EVENTS}")


def _with_checkpoint(
    writer: DataStreamWriter, target: str, table_name: str, interval: str | None
) -> DataStreamWriter:
    """Set the trigger and store the checkpoint with its table, so the two are never mismatched."""
    writer = writer.option(
        "checkpointLocation", f"{_state_folder(target, table_name)}/progress"
    )
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def _state_folder(target: str, table_name: str) -> str:
    return f"{target}/stream_state/{table_name}"


def _empty_staged_events(spark: SparkSession) -> DataFrame:
    return flatten_events(empty_frame(spark, EXPORT))
