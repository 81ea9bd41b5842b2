"""Test parsing of all four raw API page types, using synthetic bodies that are deliberately malformed or mistyped."""

import json
from datetime import datetime

import pytest

from tallyworks.plans.marketplace import catalog, wb_charges
from tallyworks.plans.marketplace.settings import NO_MANAGER
from tallyworks.streaming.queries import stream_catalog_upsert
from tests.support import collect_sorted, make_arrow_table, write_tables

VALID_BODIES = {
    "cards": '{"cards": [{"nmID": 1}]}',
    "acceptance": '{"report": [{"nmID": 1, "total": 2}]}',
    "offers": '{"result": {"items": [{"product_id": 1, "offer_id": "a"}]}}',
    "offer_detail": '{"result": {"name": "n", "sku": 1}}',
}
MALFORMED_SUFFIXES = [',"x":1', "}]}junk", "]", ',"seal"]', ',"', " {}", "}"]


def make_page_rows(*pages: tuple[str, str]) -> list[dict]:
    return [
        {"fetch_id": fetch_id, "kind": kind, "org": "o", "product_id": 1, "body": body}
        for fetch_id, (kind, body) in enumerate(pages)
    ]


@pytest.fixture
def pages(spark):
    return lambda *responses: spark.createDataFrame(
        make_arrow_table("api_pages", make_page_rows(*responses))
    )


def make_valid_variants(body: str) -> list[str]:
    return [body, f" \n{body}\t", body[:-1] + ', "cursor": {"total": 1, "total": 2}}']


def make_malformed_variants(body: str) -> list[str]:
    return [
        *(body + suffix for suffix in MALFORMED_SUFFIXES),
        body[:-1],
        json.dumps(body),
        f"[{body}]",
        body.replace("1", "NaN"),
    ]


def test_stream_quarantines_malformed_card_pages(spark, tmp_path):
    bodies = make_valid_variants(VALID_BODIES["cards"]) + make_malformed_variants(
        VALID_BODIES["cards"]
    )
    data_dir = write_tables(
        tmp_path / "in", api_pages=make_page_rows(*(("cards", body) for body in bodies))
    )
    assert collect_sorted(
        stream_catalog_upsert(spark, data_dir, str(tmp_path)), "sku", "fetch_id"
    ) == [(1, 2)]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "unreadable_card_pages")), "body"
    ) == sorted(zip(bodies[3:]))


def test_flatten_cards_handles_duplicate_keys_and_type_mismatches(pages):
    body = r"""{"cursor": {"total": 1, "total": 2}, "cards": [
        {"nmID": 9, "title": "s\"{[\\А", "updatedAt": "2025-01-01T10:00Z", "tags": [{"name": "m"}]},
        {"nmID": 10, "tags": "x", "title": {"ru": "nested"}},
        {"nmID": 4.7, "title": 12}, {"nmID": true, "title": ""}, {"nmID": "12", "tags": [7]}, {"nmID": 1.3e1},
        {"nmID": 9223372036854775808}, {"nmID": 1, "nmID": 14}, "{\"nmID\": 15}", [{"nmID": 16}]
    ]}"""
    cards = collect_sorted(
        catalog.flatten_cards(pages(("cards", body))),
        "card_no",
        "sku",
        "title",
        "manager",
        "updated_at",
    )
    assert cards[0] == (1, 9, 's"{[\\А', "m", datetime(2025, 1, 1, 10))
    assert [card[1] for card in cards[1:]] == [
        10,
        None,
        None,
        12,
        13,
        None,
        14,
        None,
        None,
    ]
    assert [card[2:] for card in cards[1:5]] == [
        (title, NO_MANAGER, None) for title in (None, "12", "", None)
    ]


def test_long_escaped_string_is_not_truncated(pages):
    title = 'я"\n' * 100_000
    assert (
        catalog.flatten_cards(
            pages(("cards", json.dumps({"cards": [{"title": title}]})))
        )
        .first()
        .title
        == title
    )


def test_acceptance_fees_require_integer_sku_and_numeric_total(pages):
    body = """{"try": 1, "try": 2, "report": [{"nmID": 4, "total": 1.5}, {"nmID": 4.7, "total": 100},
        {"nmID": true, "total": 100}, {"nmID": 4, "total": true}, {"nmID": 4, "total": "NaN"}, 7]}"""
    assert collect_sorted(
        wb_charges.sum_acceptance_fees(pages(("acceptance", body)))
    ) == [("o", 4, 3, 1.5)]


def test_offer_catalog_handles_duplicate_keys_and_type_mismatches(pages):
    offers_body = """{"result": {"last_id": 1, "last_id": 2,
        "items": [{"product_id": 1, "offer_id": "a"}, {"product_id": 1.5, "offer_id": []}]}}"""
    detail_bodies = [
        '{"result": {"name": "old", "name": "new", "sku": true}}',
        VALID_BODIES["offer_detail"] + ',"x":1',
    ]
    catalog_df = catalog.offer_catalog(
        pages(
            ("offers", offers_body), *(("offer_detail", body) for body in detail_bodies)
        )
    )
    assert collect_sorted(catalog_df) == [
        ("o", None, None, 1, None, None, False),
        ("o", 1, "a", 1, "new", None, True),
    ]
