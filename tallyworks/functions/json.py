"""Parse JSON with strict syntax validation and lenient per-field type conversion.

Spark's built-in parsers ignore anything after the first value, and either reject duplicate keys or discard an
array if one element has the wrong type. This module parses leaves as strings and casts them afterwards. Objects
whose nesting matches the schema are parsed in a single pass; other input is parsed level by level.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    sha2,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from tallyworks.functions.arrays import let
from tallyworks.functions.numbers import parse_number

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Prepended to every string, including keys, so that a string is never mistaken for an object or array.
STRING_PREFIX = "s"


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one valid JSON value.

    A type mismatch nulls only the affected field or element. Duplicate keys take the last value. Numbers
    may be quoted, and a number or boolean in a string field is read as its literal text.
    """
    parsers = (
        (_parse_single_pass, _level_by_level)
        if isinstance(data_type, StructType)
        else (_level_by_level,)
    )
    marked = regexp_replace(text, JSON_STRING_PATTERN, f'"{STRING_PREFIX}$1"')
    parsed = let(
        marked,
        lambda json_str: coalesce(
            *(parse(json_str, _to_raw_schema(data_type)) for parse in parsers)
        ),
    )
    return let(parsed, lambda value: _cast_to_type(value, data_type))


def _to_raw_schema(data_type: DataType) -> DataType:
    """Return a schema with the same nesting, prefixed field names and string leaves."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(STRING_PREFIX + field.name, _to_raw_schema(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_to_raw_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )


def _parse_single_pass(marked: Column, outline: StructType) -> Column:
    """Parse in one pass, returning null unless the text is one valid object whose nesting matches the schema."""
    # Prefixed input cannot have the key "end", so the sentinel is second only if exactly one value precedes it.
    wrapped = concat(lit('{"both":['), marked, lit(',{"end":true}]}'))
    element_schema = StructType([*outline, StructField("end", BooleanType())])
    schema = StructType(
        [
            StructField("both", ArrayType(element_schema)),
            StructField("misfit", StringType()),
        ]
    )

    def unwrap(parsed: Column) -> Column:
        value = get(parsed["both"], 0)
        sentinel = get(parsed["both"], 1)
        return when(
            parsed["misfit"].isNull() & sentinel["end"], value.dropFields("end")
        )

    return let(
        from_json(
            wrapped,
            schema,
            STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "misfit"},
        ),
        unwrap,
    )


def _level_by_level(marked: Column, outline: DataType) -> Column:
    """Parse exactly one valid value, or return null. A missing object or array nulls only that field or element."""

    def extract_single_value(sentinel: Column) -> Column:
        # The input cannot contain its own hash, so the sentinel is second only if exactly one value precedes it.
        wrapped = concat(lit("["), marked, lit(',"'), sentinel, lit('"]'))
        return let(
            _parse_array(wrapped),
            lambda elements: when(get(elements, 1) == sentinel, elements[0]),
        )

    return let(
        let(sha2(marked, 256), extract_single_value),
        lambda value: _parse_nested(value, outline),
    )


def _parse_array(json_array: Column) -> Column:
    return from_json(json_array, "array<string>", STRICT_JSON_OPTIONS)


def _parse_nested(value: Column, outline: DataType) -> Column:
    if isinstance(outline, StructType):

        def parse_fields(raw: Column) -> Column:
            return struct(
                *(
                    _parse_nested(raw[field.name], field.dataType).alias(field.name)
                    for field in outline
                )
            )

        fields = from_json(
            value,
            ", ".join(f"`{name}` string" for name in outline.names),
            STRICT_JSON_OPTIONS,
        )
        return when(value.startswith("{"), let(fields, parse_fields))
    if isinstance(outline, ArrayType):
        elements = transform(
            _parse_array(value),
            lambda element: _parse_nested(element, outline.elementType),
        )
        return when(value.startswith("["), elements)
    return value


def _cast_to_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_to_type(value[STRING_PREFIX + field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _cast_to_type(element, data_type.elementType)
        )
    scalar = when(value.startswith(STRING_PREFIX), substr(value, lit(2))).when(
        ~value.substr(1, 1).isin("{", "["), value
    )
    return (
        scalar if isinstance(data_type, StringType) else parse_number(scalar, data_type)
    )
