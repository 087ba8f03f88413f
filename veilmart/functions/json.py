"""Strict parsing of JSON strings that may be malformed or loosely typed."""

import secrets
from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_CORRUPT_RECORD_COLUMN = "mismatch"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Maps Spark type names to JSON type names. All unlisted types are numeric.
_TYPE_NAMES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a string as a struct, returning null unless it is exactly one valid JSON object.

    A value that does not match its declared type becomes null without affecting other values.
    ``from_json`` is fast but cannot distinguish type mismatches from malformed JSON, so the few
    rows it marks as corrupt are reparsed as a variant, or per element if they have duplicate keys.

    All parsers stop after the first value. To detect trailing content, the input is wrapped in an
    array ahead of a randomly named sentinel, which is at index 1 only after one complete value.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    element_schema = StructType([*schema]).add(_SENTINEL_KEY, BooleanType())
    variant = try_parse_json(wrapped_json)
    parsed = coalesce(
        _parse_strict(wrapped_json, element_schema),
        try_variant_get(
            variant, f"$.{_SENTINEL_KEY}", ArrayType(element_schema).simpleString()
        ),
        _parse_per_element(wrapped_json, element_schema),
    )

    def unwrap(elements: Column) -> Column:
        return when(
            get(elements, 1)[_SENTINEL_KEY], get(elements, 0).dropFields(_SENTINEL_KEY)
        )

    return _evaluate_once(parsed, unwrap)


def json_integer(variant: Column) -> Column:
    """Extract a JSON integer of up to 64 bits from a variant; ``"7"`` and ``7.0`` yield null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("long"))


def json_type(variant: Column) -> Column:
    """Return the JSON type name of a variant value."""
    type_map = create_map(*map(lit, chain.from_iterable(_TYPE_NAMES.items())))
    type_name = try_element_at(
        type_map, substring_index(schema_of_variant(variant), "<", 1)
    )
    return when(variant.isNull(), "null").otherwise(coalesce(type_name, lit("number")))


def _parse_strict(wrapped_json: Column, schema: StructType) -> Column:
    """Parse the wrapper's array, returning null on malformed JSON or any type mismatch."""
    wrapper_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    parsed = from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)
    return _evaluate_once(
        parsed,
        lambda row: when(row[_CORRUPT_RECORD_COLUMN].isNull(), row[_SENTINEL_KEY]),
    )


def _parse_per_element(wrapped_json: Column, schema: StructType) -> Column:
    """Like ``_parse_strict``, but read array elements as strings first to isolate invalid ones."""
    element_types = {
        f.name: f.dataType.elementType
        for f in schema
        if isinstance(f.dataType, ArrayType)
    }
    relaxed_schema = StructType()
    for field in schema:
        relaxed_schema.add(
            field.name,
            ArrayType(StringType()) if field.name in element_types else field.dataType,
        )

    def parse_object_array(raw_elements: Column, element_type: DataType) -> Column:
        return transform(
            raw_elements, lambda x: when(x.startswith("{"), from_json(x, element_type))
        )

    def parse_array_fields(record: Column) -> Column:
        for name, element_type in element_types.items():
            is_object = isinstance(element_type, StructType | MapType)
            raw = record[name]
            elements = (
                parse_object_array(raw, element_type)
                if is_object
                else raw.try_cast(ArrayType(element_type))
            )
            record = record.withField(name, elements)
        return record

    return transform(_parse_strict(wrapped_json, relaxed_schema), parse_array_fields)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` once however often it is referenced."""
    return get(transform(array(expr), func), 0)
