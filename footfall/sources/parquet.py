"""Read and write plain Parquet directories."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from footfall.sources.files import Files

# The partition value Spark uses in directory names when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Up to this size, write time is dominated by the overhead of opening files.
SMALL_WRITE_BYTES = 16 * 1024 * 1024
SMALL_WRITE_TASKS = 32

# Listing a few months of date partitions on the driver is faster than launching a task per path,
# which Spark does above 32 paths. Only applied if the session has not set the threshold.
LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"
DIRECTLY_LISTED_FOLDERS = 128

# Each open file holds buffers, so past this many partitions a task sorts its remaining rows.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES_PER_TASK = 100


def repartition_for_write(
    df: DataFrame, *columns: str, few_rows: bool = False
) -> DataFrame:
    """Repartition so that a write partitioned by `columns` produces few, well-sized files.

    Rebalancing splits large partitions across tasks, but would write all of a small table in one
    task. Small tables, identified by `few_rows` or Spark's estimate, are hash-partitioned instead.
    """
    if few_rows or estimate_bytes(df) <= SMALL_WRITE_BYTES:
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(min(cores, SMALL_WRITE_TASKS), *columns)
    return df.hint("rebalance", *columns)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so partitioned writes avoid sorting and spilling.

    Applies to the whole session until the block exits. An existing setting is left unchanged.
    """
    if spark.conf.get(OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)


def partition_folder(table_path: str, column: str, value: str | None) -> str:
    """Return the partition directory for a date or other value that needs no escaping."""
    return f"{table_path}/{column}={NULL_PARTITION if value is None else value}"


def list_partition_values(
    spark: SparkSession, path: str, column: str
) -> list[str | None]:
    """List a partition column's values from directory names, without reading any data."""
    parts = (name.partition("=") for name in sorted(Files(spark).names_in(path)))
    return [
        None if value == NULL_PARTITION else value
        for key, _, value in parts
        if key == column
    ]


def read_folder(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a table in schema column order, or return an empty DataFrame if it does not exist."""
    if not Files(spark).exists(path):
        return empty_frame(spark, schema)
    return create_reader(spark, schema).parquet(path).select(schema.names)


def read_partitions(
    spark: SparkSession,
    schema: StructType,
    root: str,
    column: str,
    values: Iterable[str | None],
) -> DataFrame:
    """Read the requested partitions that exist, without listing any others."""
    requested_paths = sorted(partition_folder(root, column, value) for value in values)
    paths = list(filter(Files(spark).exists, requested_paths))
    if not paths:
        return empty_frame(spark, schema)
    return (
        create_reader(spark, schema)
        .option("basePath", root)
        .parquet(*paths)
        .select(schema.names)
    )


def overwrite(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the whole table, even if the session uses dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the whole table and read it back."""
    overwrite(df, path, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Create a reader with an explicit schema, raising the parallel listing threshold if unset."""
    if spark.conf.get(LISTING_SETTING, None) is None:
        spark.conf.set(LISTING_SETTING, DIRECTLY_LISTED_FOLDERS)
    return spark.read.schema(schema)


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, as shown by `explain("cost")`."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
