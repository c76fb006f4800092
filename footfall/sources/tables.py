"""Date-partitioned Parquet tables with partition-level updates."""

import posixpath
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sources.files import Files
from footfall.sources.parquet import (
    repartition_for_write,
    empty_frame,
    overwrite,
    partition_folder,
    list_partition_values,
    read_folder,
    read_partitions,
)

# A date, an ISO date string, or None for the null partition.
Day = date | str | None


class MissingTableError(FileNotFoundError):
    """Raised when a table has no completed write or its staged data is missing."""


@dataclass(frozen=True)
class TableState:
    """Table metadata: the last change ID and the staging location of any unpublished data."""

    change_id: str | None = None
    staged_in: str | None = None
    staged_dates: list[str | None] = field(default_factory=list)


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table that supports one writer at a time.

    Parquet cannot swap multiple partitions atomically, so `replace_dates` stages the new rows,
    commits them in the state file, and only then copies them into the table. A failure before the
    commit leaves the table unchanged. After the commit, `read` already returns the new rows and
    the next writer completes the copy.

    Each file is sorted by `cluster_by`. Set `few_rows` if the partitions will always be small.
    """

    spark: SparkSession
    path: str
    schema: StructType
    cluster_by: tuple[str, ...] = ()
    date_column: str = "event_date"
    few_rows: bool = False

    def exists(self) -> bool:
        """Return whether the table has at least one completed write."""
        return self._state() is not None

    def last_change(self) -> str | None:
        """Return the most recently committed change ID, if any."""
        return (self._state() or TableState()).change_id

    def dates(self) -> list[date | None]:
        """List partition dates, including staged ones, without reading any data."""
        values = [*self._dates_in(self.path), *self._required_state().staged_dates]
        return [value and date.fromisoformat(value) for value in dict.fromkeys(values)]

    def read(self, dates: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing other partitions."""
        state = self._required_state()
        if dates is None and state.staged_in is None:
            return read_folder(self.spark, self.schema, self.path)
        if dates is None:
            dates = [*self._dates_in(self.path), *state.staged_dates]
        requested_dates = _to_date_strings(dates)
        staged_dates = requested_dates.intersection(state.staged_dates)
        df = self._scan(self.path, requested_dates - staged_dates)
        if staged_dates:
            df = df.unionByName(self._scan(self._staged_folder(state), staged_dates))
        return df

    def read_or_empty(self, dates: Iterable[Day] | None = None) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        return (
            self.read(dates) if self.exists() else empty_frame(self.spark, self.schema)
        )

    def replace(
        self,
        df: DataFrame,
        change_id: str | None = None,
        on_staged: Callable[[], None] | None = None,
    ) -> None:
        """Atomically replace the table's contents with `df`. The first write skips staging."""
        if self.exists():
            self.publish()
            self.replace_dates(df, self._dates_in(self.path), change_id, on_staged)
        else:
            overwrite(self._arranged(df), self.path, *self._folder_columns)
            self._save(TableState(change_id))

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: callers that may retry must exclude rows already stored."""
        self.publish()
        self._arranged(df).write.parquet(self.path, "append", self._folder_columns)
        self._save(TableState(self.last_change()))

    def overwrite_dates(
        self, df: DataFrame, dates_to_truncate: Iterable[Day] = ()
    ) -> None:
        """Overwrite the partitions in `df` and truncate `dates_to_truncate`, without staging.

        Only safe if `df` is not derived from this table and a retry would write it again.
        """
        if not self.exists():
            return self.replace(df)
        self.publish()
        self._overwrite_dates(self._arranged(df))
        for day in _to_date_strings(dates_to_truncate):
            self._empty(day)
        self._save(TableState(self.last_change()))

    def replace_dates(
        self,
        df: DataFrame,
        dates: Iterable[Day] = (),
        change_id: str | None = None,
        on_staged: Callable[[], None] | None = None,
    ) -> None:
        """Atomically replace the partitions in `df` and truncate the rest of `dates`."""
        self.publish()
        with self._files.work_folder(self._staging) as dir_name:
            staged_path = f"{self._staging}/{dir_name}"
            overwrite(self._arranged(df), staged_path, *self._folder_columns)
            replaced_dates = _to_date_strings([*self._dates_in(staged_path), *dates])
            self._save(
                TableState(
                    change_id or self.last_change(), dir_name, list(replaced_dates)
                )
            )
            if on_staged:
                on_staged()
            self.publish()

    def publish(self) -> None:
        """Copy any staged partitions into the table. Safe to retry after a failure."""
        state = self._state()
        if state is None or state.staged_in is None:
            return
        staged_path = self._staged_folder(state)
        self._overwrite_dates(
            self._clustered(read_folder(self.spark, self.schema, staged_path))
        )
        for day in set(state.staged_dates).difference(self._dates_in(staged_path)):
            self._empty(day)
        self._save(TableState(state.change_id))

    def _overwrite_dates(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", self._folder_columns)

    def _empty(self, day: str | None) -> None:
        """Truncate one partition, since dynamic overwrite skips partitions with no new rows."""
        path = partition_folder(self.path, self.date_column, day)
        if self._files.exists(path):
            overwrite(
                empty_frame(self.spark, self.schema).drop(*self._folder_columns), path
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        selected = df.select(self.schema.names)
        columns = self._folder_columns
        return self._clustered(
            repartition_for_write(selected, *columns, few_rows=self.few_rows)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._folder_columns, *self.cluster_by)

    def _scan(self, path: str, dates: Iterable[str | None]) -> DataFrame:
        return read_partitions(self.spark, self.schema, path, self.date_column, dates)

    def _dates_in(self, path: str) -> list[str | None]:
        return list_partition_values(self.spark, path, self.date_column)

    def _staged_folder(self, state: TableState) -> str:
        staged_path = f"{self._staging}/{state.staged_in}"
        if not self._files.exists(staged_path):
            raise MissingTableError(
                f"The rows staged for {self.path} are gone from {staged_path}"
            )
        return staged_path

    def _state(self) -> TableState | None:
        document = self._files.read_json(f"{self.path}/_state.json")
        return None if document is None else TableState(**document)

    def _required_state(self) -> TableState:
        state = self._state()
        if state is None:
            raise MissingTableError(f"No finished table at {self.path}")
        return state

    def _save(self, state: TableState) -> None:
        self._files.write_json(f"{self.path}/_state.json", asdict(state))

    @property
    def _folder_columns(self) -> list[str]:
        return [self.date_column]

    @property
    def _staging(self) -> str:
        return posixpath.join(posixpath.dirname(self.path), "_staging")

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark)


def _to_date_strings(dates: Iterable[Day]) -> set[str | None]:
    return {day and str(day) for day in dates}
