"""Builders of small inputs. All visitors, accounts and orders are made up for the tests."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.marts.staging import flatten_events
from footfall.sources.inputs import SCHEMAS, input_path

Record = dict[str, Any]

MARCH_1 = date(2024, 3, 1)
NOON = datetime(2024, 3, 1, 12)


def after(**duration: float) -> datetime:
    """Return noon on March 1 offset by the given duration."""
    return NOON + timedelta(**duration)


def make_parameter(key: str | None, value: str | int | None) -> Record:
    value_field = "int_value" if isinstance(value, int) else "string_value"
    return {"key": key, "value": {value_field: value}}


def item(item_id: str | None, quantity: int | None = 1, **fields: Any) -> Record:
    return {"item_id": item_id, "item_name": item_id, "quantity": quantity, **fields}


def event(
    name: str | None = "page_view",
    at: datetime = NOON,
    visitor: str | None = "v",
    session: int | None = 1,
    parameters: Mapping[str, str | int] | None = None,
    **fields: Any,
) -> Record:
    """Build an export row. Event date and arrival time come from `at` unless set in `fields`."""
    event_params = {"ga_session_id": session, **(parameters or {})}
    return {
        "event_date": f"{at:%Y%m%d}",
        "event_timestamp": (at - datetime(1970, 1, 1)) // timedelta(microseconds=1),
        "event_name": name,
        "user_pseudo_id": visitor,
        "event_params": [
            make_parameter(key, value) for key, value in event_params.items()
        ],
        "received_at": at,
        **fields,
    }


def purchase(order: str | None, revenue: float | None = 10.0, **fields: Any) -> Record:
    totals = {
        "transaction_id": order,
        "purchase_revenue_in_usd": revenue,
        "total_item_quantity": 1,
    }
    return event(
        **{"name": "purchase", "ecommerce": totals, "items": [item("pan")], **fields}
    )


def create_export_df(spark: SparkSession, events: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table("event_export", events))


def create_staged_df(spark: SparkSession, events: Iterable[Record]) -> DataFrame:
    return flatten_events(create_export_df(spark, events))


def write_export(path: Path, events: Iterable[Record]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table("event_export", events), path)
    return str(path)


def write_input_tables(directory: Path, **tables: Sequence[Record]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])),
            input_path(str(directory), name),
        )
    return str(directory)


def get_parquet_mtimes(directory: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under `directory` to its modification time."""
    files = Path(directory).rglob("*.parquet")
    return {str(file.relative_to(directory)): file.stat().st_mtime_ns for file in files}


@contextmanager
def unreadable(*directories: str | Path) -> Iterator[None]:
    """Temporarily zero out the Parquet files in `directories` so that reading them fails.

    The corruption is intentional. File sizes and timestamps are preserved.
    """
    files = [
        file for directory in directories for file in Path(directory).glob("*.parquet")
    ]
    originals = {file: (file.read_bytes(), file.stat()) for file in files}
    assert len(originals) >= len(directories)

    def rewrite_files(zero_fill: bool) -> None:
        for file, (content, file_stat) in originals.items():
            file.write_bytes(bytes(len(content)) if zero_fill else content)
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(zero_fill=True)
    yield
    rewrite_files(zero_fill=False)


def _to_arrow_table(name: str, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
