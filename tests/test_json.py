"""Test the JSON reader against Python's json module, using synthetic documents with deliberate type and syntax errors."""

import json
import random

from pyspark.sql.functions import col, raise_error
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tallyworks.functions import json as reader
from tests.support import frame

ITEM_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("tags", ArrayType(StructType().add("name", "string")))
)
PAGE_SCHEMA = StructType().add("end", "string").add("items", ArrayType(ITEM_SCHEMA))
JSON_LEAF_VALUES = [
    "null",
    "7",
    '"12"',
    "true",
    '""',
    '"end"',
    '"{\\"id\\": 1}"',
    '"\\u0065nd \\\\"',
    '"ё]"',
    "{}",
    "[]",
    "[1]",
]
MALFORMED_SUFFIXES = [
    ',{"end":true}',
    ',{"end":true}]}',
    ',{"\\u0065nd":true}',
    "]}",
    '],"both":[{}',
    ',"',
    " {}",
    ",",
]


def generate_random_json(rng: random.Random, data_type: DataType, slips: float) -> str:
    """Generate random JSON for ``data_type``. Keys may be missing or duplicated.

    Each struct or array is replaced by a random leaf value with probability ``slips``.
    """
    if isinstance(data_type, StructType) and rng.random() >= slips:
        fields = rng.choices(data_type.fields, k=rng.randrange(4))
        return (
            "{"
            + ", ".join(
                f'"{field.name}": {generate_random_json(rng, field.dataType, slips)}'
                for field in fields
            )
            + "}"
        )
    if isinstance(data_type, ArrayType) and rng.random() >= slips:
        return (
            "["
            + ",\n".join(
                generate_random_json(rng, data_type.elementType, slips)
                for _ in range(rng.randrange(4))
            )
            + "]"
        )
    return rng.choice(JSON_LEAF_VALUES)


def cast_to_type(value, data_type: DataType):
    if isinstance(data_type, StructType):
        fields = (
            (field.name, cast_to_type(value.get(field.name), field.dataType))
            for field in data_type
        )
        return dict(fields) if isinstance(value, dict) else None
    if isinstance(data_type, ArrayType):
        return (
            [cast_to_type(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    if value is None or isinstance(value, dict | list):
        return None
    value_str = value if isinstance(value, str) else json.dumps(value)
    return (
        value_str
        if isinstance(data_type, StringType)
        else int(value_str) if value_str.isdigit() else None
    )


def plainly_parsed(text: str):
    try:
        return cast_to_type(json.loads(text), PAGE_SCHEMA)
    except json.JSONDecodeError:
        return None


def parse_pages(spark, documents: list[str | None]) -> list:
    raw_df = frame(spark, "number int, text string", *enumerate(documents))
    parsed_df = raw_df.select(
        "number", reader.parse_json(col("text"), PAGE_SCHEMA).alias("page")
    )
    return parsed_df.toArrow().sort_by("number")["page"].to_pylist()


def test_parse_json_matches_python_on_valid_mistyped_and_malformed_documents(spark):
    rng = random.Random(0)
    well_formed = [
        generate_random_json(rng, PAGE_SCHEMA, error_rate)
        for error_rate in (0, 0.1, 0.4)
        for _ in range(500)
    ]
    truncated = [text[: rng.randrange(len(text))] for text in well_formed]
    documents = [
        *well_formed,
        *truncated,
        *(text + rng.choice(MALFORMED_SUFFIXES) for text in well_formed + truncated),
    ]
    assert parse_pages(spark, [*documents, None]) == [
        *map(plainly_parsed, documents),
        None,
    ]


def test_parse_json_uses_single_pass_when_nesting_matches_schema(spark, monkeypatch):
    monkeypatch.setattr(
        reader, "_level_by_level", lambda json_col, schema: raise_error(json_col)
    )
    documents = [
        generate_random_json(random.Random(seed), PAGE_SCHEMA, slips=0)
        for seed in range(300)
    ]
    assert parse_pages(spark, documents) == list(map(plainly_parsed, documents))
