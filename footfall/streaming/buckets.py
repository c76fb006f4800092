"""Tables hash-bucketed by key within each date, so updates rewrite only the affected buckets."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    expr,
    lit,
    pmod,
    shiftleft,
    str_to_map,
    xxhash64,
)

from footfall.sources.parquet import (
    NULL_PARTITION,
    partition_folder,
    list_partition_values,
)
from footfall.sources.tables import DatePartitionedTable

BUCKET = "bucket"

# Enough bits to distinguish the 24 hours of a day.
_HOUR_BITS = 5


@dataclass(frozen=True)
class BucketedTable(DatePartitionedTable):
    """A table read and replaced by cell: a (date, bucket) partition like `2024-03-01/bucket=5`.

    Each date has its own bucket count, a power of two inferred from its directory names.
    """

    def cells(self, days: Iterable[str], path: str | None = None) -> list[str]:
        """List the stored (date, bucket) partitions for the given date partition values."""
        return [f"{day}/{BUCKET}={n}" for day in days for n in self._buckets(day, path)]

    def bucket_counts(self, days: Iterable[str]) -> dict[str, int]:
        """Return the number of buckets for each given date."""
        return {
            day: 2 ** max(self._buckets(day), default=0).bit_length() for day in days
        }

    def _buckets(self, day: str, path: str | None = None) -> list[int]:
        partition_path = partition_folder(path or self.path, self.date_column, day)
        return list(map(int, list_partition_values(self.spark, partition_path, BUCKET)))

    def _dates_in(self, path: str) -> list[str]:
        return self.cells(
            [day or NULL_PARTITION for day in super()._dates_in(path)], path
        )

    @property
    def _folder_columns(self) -> list[str]:
        return [self.date_column, BUCKET]


@dataclass(frozen=True)
class Bucketing:
    """Assigns rows to (date, bucket) partitions.

    Each date is split first by `hour`, a SQL expression that derives from a key the hour when most
    of its events occur, and then by key hash. This co-locates concurrently active keys in a few
    buckets.
    """

    date_column: str
    key: Sequence[str]
    hour: str = "NULL"

    def assign(self, df: DataFrame, bucket_counts: Mapping[str, int]) -> DataFrame:
        """Add or replace the bucket column, using each date's bucket count."""
        count_pairs = ",".join(
            f"{day}:{n}" for day, n in bucket_counts.items() if n > 1
        )
        num_buckets = coalesce(
            str_to_map(lit(count_pairs))[self._day].cast("int"), lit(1)
        )
        return df.withColumn(BUCKET, pmod(self._hash, num_buckets).cast("int"))

    def days(self, df: DataFrame) -> list[str]:
        """Collect the distinct dates in `df` as partition directory values."""
        return [row[0] for row in df.select(self._day).distinct().collect()]

    def cells(self, df: DataFrame) -> list[str]:
        """Collect the distinct partitions of a bucketed DataFrame, one per date and bucket."""
        partition = concat_ws(f"/{BUCKET}=", self._day, BUCKET)
        return [row[0] for row in df.select(partition).distinct().collect()]

    def growth(self, df: DataFrame, keys_per_bucket: int) -> dict[str, int]:
        """Return the bucket count multiplier for each date whose buckets are over capacity."""
        load = (
            approx_count_distinct(self._hash) / count_distinct(BUCKET) / keys_per_bucket
        )
        load_factors = df.groupBy(self._day).agg(load).collect()
        return {
            day: 2 ** math.ceil(math.log2(load))
            for day, load in load_factors
            if load > 1
        }

    @property
    def _day(self) -> Column:
        return coalesce(col(self.date_column).cast("string"), lit(NULL_PARTITION))

    @property
    def _hash(self) -> Column:
        key_hash = xxhash64(*self.key)
        hour = pmod(coalesce(expr(self.hour), key_hash), lit(2**_HOUR_BITS))
        return shiftleft(key_hash, _HOUR_BITS).bitwiseOR(hour)
