"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.plain_sql import build_sql
from footfall.sources.inputs import SCHEMAS


def make_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration values."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(query: DataFrame | StreamingQuery) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        query.explain()
    return buffer.getvalue()


def run_reference_sql(
    data_dir: str | Path, query_name: str, columns: str = "*"
) -> list[dict[str, Any]]:
    """Run one of the library's reference SQL queries and return its rows as dictionaries."""
    return to_records(
        run_sql(data_dir, f"SELECT {columns} FROM ({build_sql(query_name)})")
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match in any order, counting duplicates and with a float tolerance."""
    actual_rows = sorted(
        (tuple(row.values()) for row in to_records(actual)), key=_row_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_frames_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same column names and rows."""
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, (row.values() for row in to_records(expected)))


def assert_matches_sql(
    actual: DataFrame, data_dir: str | Path, query_name: str
) -> None:
    """Assert that `actual` matches the result of one of the library's reference SQL queries."""
    assert_frames_equal(actual, run_sql(data_dir, build_sql(query_name)))


def _to_naive_utc(value: Any) -> Any:
    return value.replace(tzinfo=None) - value.utcoffset() if _is_aware(value) else value


def _is_aware(value: Any) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign the rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(value: Any, other: Any) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(value) is type(other) and value == other
