"""Input tables in a data directory, each stored as `<name>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import schema

SCHEMAS = {
    "event_export": schema.EXPORT,
    "event_reexport": schema.EXPORT,
    "event_lines": schema.EVENT_LINES,
    "erasure_requests": schema.ERASURE_REQUESTS,
    "job_runs": schema.JOB_RUNS,
}

# Default run date for named queries.
DEFAULT_AS_OF = date(2024, 3, 3)


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))
