"""Parse raw marketplace API responses, stored as one JSON body per row."""

from functools import reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, when
from pyspark.sql.types import DataType

from tallyworks.functions.json import parse_json


class Payload(NamedTuple):
    path: str
    schema: str


# JSON path to the payload and schema of the fields to read, for each page kind.
PAYLOADS = {
    "cards": Payload(
        "cards",
        "array<struct<nmID: bigint, vendorCode: string, subjectName: string, brand: string, title: string,"
        " tags: array<struct<name: string>>, createdAt: string, updatedAt: string>>",
    ),
    "acceptance": Payload("report", "array<struct<nmID: bigint, total: double>>"),
    "offers": Payload(
        "result.items", "array<struct<product_id: bigint, offer_id: string>>"
    ),
    "offer_detail": Payload("result", "struct<name: string, sku: bigint>"),
}


def payload(kind: str) -> Column:
    """Parse a page's payload with its declared schema. Return null if ``body`` is invalid JSON or has no payload.

    A field with a type mismatch becomes null without affecting the rest of the page.
    """
    path, schema = PAYLOADS[kind]
    path_parts = path.split(".")
    page_ddl = reduce(
        lambda inner, name: f"struct<{name}: {inner}>", reversed(path_parts), schema
    )
    return reduce(
        getitem, path_parts, parse_json(col("body"), DataType.fromDDL(page_ddl))
    )


def is_readable() -> Column:
    """Return whether a page has a known kind and a parseable payload for that kind."""
    return coalesce(
        *(when(col("kind") == kind, payload(kind).isNotNull()) for kind in PAYLOADS),
        lit(False),
    )


def explode_page_entries(pages: DataFrame, kind: str) -> DataFrame:
    """Explode the parseable array payloads of ``kind`` into one row per ``entry``, with a 1-based ``entry_no``."""
    entries = pages.where(col("kind") == kind).select(
        "fetch_id", "org", posexplode(payload(kind)).alias("position", "entry")
    )
    return entries.select(
        "fetch_id", "org", (col("position") + 1).alias("entry_no"), "entry"
    )
