"""Explicit input schemas. Nothing is inferred, so schema drift cannot go unnoticed."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INTEGER = LongType()
_AMOUNT = DoubleType()
_TIME = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PARAMETER = _struct(key=_TEXT, value=_struct(string_value=_TEXT, int_value=_INTEGER))

ITEM = _struct(
    item_id=_TEXT,
    item_name=_TEXT,
    item_category=_TEXT,
    item_brand=_TEXT,
    price_in_usd=_AMOUNT,
    quantity=_INTEGER,
    item_revenue_in_usd=_AMOUNT,
)

# An event as the shop sends it.
RAW_EVENT = _struct(
    event_date=_TEXT,
    event_timestamp=_INTEGER,
    event_name=_TEXT,
    user_pseudo_id=_TEXT,
    event_params=ArrayType(PARAMETER),
    ecommerce=_struct(
        transaction_id=_TEXT,
        purchase_revenue_in_usd=_AMOUNT,
        total_item_quantity=_INTEGER,
    ),
    items=ArrayType(ITEM),
    device=_struct(
        category=_TEXT, operating_system=_TEXT, web_info=_struct(browser=_TEXT)
    ),
    geo=_struct(country=_TEXT, city=_TEXT),
    traffic_source=_struct(source=_TEXT, medium=_TEXT, name=_TEXT),
    user_id=_TEXT,
)

# One row per event delivery: the raw event plus its ingestion timestamp.
EXPORT = StructType([*RAW_EVENT.fields, StructField("received_at", _TIME)])

EVENT_LINES = _struct(line_id=_INTEGER, file_name=_TEXT, payload=_TEXT)

ERASURE_REQUESTS = _struct(
    request_id=_INTEGER, user_pseudo_id=_TEXT, requested_at=_TIME
)

JOB_RUNS = _struct(
    run_id=_INTEGER,
    started_at=_TIME,
    started_by=_TEXT,
    full_refresh=BooleanType(),
    outcome=_TEXT,
)


class SchemaError(ValueError):
    """Raised when a required input field is missing or has the wrong type."""


def require_fields(actual: StructType, expected: StructType) -> None:
    """Raise a SchemaError listing every missing or mistyped field. Extra fields are allowed."""
    mismatches = list(_find_mismatches(actual, expected, ""))
    if mismatches:
        raise SchemaError("The input does not fit its schema: " + "; ".join(mismatches))


def _find_mismatches(actual: DataType, expected: DataType, path: str) -> Iterator[str]:
    if type(actual) is not type(expected):
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"
    elif isinstance(expected, ArrayType):
        yield from _find_mismatches(
            actual.elementType, expected.elementType, f"{path}[]"
        )
    elif isinstance(expected, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from _find_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
