"""Parse JSON against a schema, distinguishing type mismatches from missing values.

`from_json` alone can't: it rejects quoted integers and accepts any JSON value as a string. Here it
parses only the nested structure. Leaf values are read as variants, which preserve their JSON type,
then validated and cast.
"""

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A random field name, so input records cannot spoof it.
_SENTINEL = f"seal_{uuid4().hex}"


def parse_untyped(text: Column, schema: StructType) -> Column:
    """Parse JSON for `to_typed_struct`. Store the result in a column to avoid reparsing it."""
    element_schema = _to_variant_schema(schema).add(_SENTINEL, "boolean")
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add("unreadable", "string")
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"}
    return from_json(_wrap_in_envelope(text), envelope_schema, options)


def to_typed_struct(parsed: Column, schema: StructType) -> Column:
    """Cast parsed JSON to a struct; return null unless it is a single object matching the schema.

    Integers may be quoted. Missing fields are null, and fields not in the schema are ignored.
    """
    value = get(parsed[_SENTINEL], 0)
    is_single_object = (
        parsed["unreadable"].isNull() & get(parsed[_SENTINEL], 1)[_SENTINEL]
    )
    return when(
        is_single_object & _matches_schema(value, schema),
        value.dropFields(_SENTINEL).try_cast(schema),
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object, regardless of its fields; never null."""
    sentinel_schema = f"{_SENTINEL} ARRAY<STRUCT<{_SENTINEL} BOOLEAN>>"
    envelope = from_json(_wrap_in_envelope(text), sentinel_schema, _STRICT_JSON_OPTIONS)
    return to_json(envelope).eqNullSafe(_wrap_in_envelope(lit("{}")))


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap the text in an envelope whose trailing sentinel forces the parser to read all input.

    The parser would otherwise ignore anything after the first JSON value.
    """
    return concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}'))


def _to_variant_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    return VariantType()


def _matches_schema(value: Column, data_type: DataType) -> Column:
    """Return whether every variant in the value is null or matches its declared type."""
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (_matches_schema(value[field.name], field.dataType) for field in data_type),
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value, lambda element: _matches_schema(element, data_type.elementType)
        )
    return value.isNull() | is_variant_null(value) | _has_type(value, data_type)


def _has_type(variant: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return schema_of_variant(variant) == "STRING"
    if isinstance(data_type, LongType):
        is_integer = variant.try_cast("string").rlike(r"^-?[0-9]+\z")
        return is_integer & variant.try_cast("bigint").isNotNull()
    if isinstance(data_type, DoubleType):
        return schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    raise TypeError(f"No JSON form is defined for {data_type.simpleString()}")
