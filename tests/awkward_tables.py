"""Small edge-case input tables with many nulls, duplicates, ties and boundary values.

All data is synthetic, including the deliberately malformed dates and JSON.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tallyworks.plans.marketplace import oz_ledger
from tallyworks.sources.schemas import AMOUNT, LONG, RULES, SCHEMAS

NAN, INF = float("nan"), float("inf")
ORGS = [
    "Организация 1",
    "Организация 3",
    "Организация 4",
    "Организация 5",
    "организация 1 ",
]
ORG_IDS = [12, 12, 13, 14, 16, 49, 7, None]
SKUS = [0, 1, 1, 1, 1, 2, 3, 4, 5, 2**53 + 1]
ARTICLES = [
    "A-red-42",
    "A-red-42",
    "A-red-44",
    "a-red-44 ",
    "A",
    "A-",
    "-A",
    "",
    "B-x-1",
    "нет",
    "нет-0",
    None,
]
DAYS = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 6),
    date(2025, 1, 31),
    date(2025, 2, 1),
    date(2025, 3, 9),
]
DAYS += [date(2025, 5, day) for day in (11, 12, 15, 18, 19)]
TIMES = [
    time(0),
    time(2, 30),
    time(3, 31),
    time(9, 59),
    time(10, 0, 59),
    time(10, 1),
    time(10, 5),
    time(10, 5, 59, 999999),
]
DATE_TEXTS = [
    "24.12.2024",
    "25.12.2024",
    " 11.05.2025 ",
    "12.05.2025",
    "18.05.2025",
    "2025-05-05",
    "05/05/25",
    "2025-03-09 02:30:00",
    "31.02.2025",
    "2025-13-05",
    "5.5.2025",
    "05.05.2025?",
    "05.05.2025\n",
    "уточнить",
    "",
    None,
]
TITLES = [
    "КОЖАНАЯ Куртка",
    "куртка зимняя",
    "Куртка зимняя стеганая",
    "куртка стёганая зимняя",
    "Kуртка зимняя",
    "куртка демисезонная",
    "Пальто-пиджак",
    "дубленка авиатор",
    "Дубленка двусторонняя",
    "дублёнка двухцветная",
    "",
    None,
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>busy</html>",
    '{"error": "slow down"}',
    '{"result": null}',
    '{"result": []}',
    '{"cards": {"nmID": 1}, "report": 3, "result": {"items": {}}}',
    '{"cards": [], "report": [], "result": {"items": []}}',
    '{"cards": [{"nmID": 1}], "report": [{"nmID": 1}], "cursor": {"to',
    '{"cards": [{"nmID": 1}], "report": [{"nmID": 1}]} and more',
    '{"cards": [{"nmID": 1}], "report": [{"nmID": 1}]}}',
    '{"cards": [{"nmID": 1}], "report": [{"nmID": 1}]}, {}',
    '{"try": 1, "try": 2, "cards": [{"nmID": 70}], "report": [{"nmID": 70}], "result": {"items": [{}], "sku": 70}}',
    "{'cards': [{'nmID': 1}]}",
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    rules = [
        rule
        for measure in oz_ledger.LEDGER_MEASURES.values()
        for rule in measure.plus + measure.minus
    ]
    service_groups = sorted({group for rule in rules for group in rule.groups})
    accrual_types = sorted(
        {
            accrual_type
            for rule in rules
            for accrual_type in rule.types + rule.except_types
        }
    )
    timestamps = [
        datetime.combine(day, time_of_day) for day in DAYS for time_of_day in TIMES
    ]
    week_starts = [
        date(2025, 1, 6),
        date(2025, 1, 27),
        date(2025, 2, 1),
        date(2025, 5, 5),
        date(2025, 5, 12),
        None,
    ]
    return {
        "wb_stock": _generate_rows(
            rng,
            "wb_stock",
            600,
            sku=[*SKUS, 20, 21],
            created_at=timestamps,
            barcode=["b1", "b2", "B2", None],
            warehouse_name=[
                "Тула",
                "Тула",
                "тула ",
                "Казань",
                "Санкт-Петербург Шушары",
                None,
            ],
            subject=["Куртки", None],
            organization_id=ORG_IDS,
        ),
        "wb_finance": _generate_rows(
            rng, "wb_finance", 150, sku=[*SKUS, 30], org=ORGS, date_sales=DAYS
        ),
        "wb_ad_stats": _generate_rows(
            rng,
            "wb_ad_stats",
            80,
            external_id=range(6),
            stat_date=DAYS,
            sku=[*SKUS, 40, 41, None],
        ),
        "wb_ad_ids": _generate_rows(
            rng, "wb_ad_ids", 8, external_id=range(5), organization_id=ORG_IDS
        ),
        "wb_weekly": _generate_rows(
            rng,
            "wb_weekly",
            30,
            org=[*ORGS, None],
            start_date=week_starts,
            end_date=[*DAYS, None],
        ),
        "oz_ledger": _generate_rows(
            rng,
            "oz_ledger",
            1500,
            article=ARTICLES,
            sku=[1, 2, 3, None],
            org=[*ORGS, None],
            accrual_date=[*DAYS, None],
            service_group=[*service_groups, "продажи", None],
            accrual_type=[*accrual_types, "Выручка ", None],
        ),
        "oz_stock": _generate_rows(
            rng,
            "oz_stock",
            200,
            article=[*ARTICLES, "S-1", "S-2", "T-1"],
            created_at=timestamps,
            organization_id=ORG_IDS,
        ),
        "sheet_rows": _generate_rows(
            rng,
            "sheet_rows",
            400,
            sheet=[
                "external_ads",
                "blogger_ads",
                "giveaways",
                "oz_ads",
                "oz_costs",
                "OZ_ADS",
            ],
            date_text=DATE_TEXTS,
            org=[*ORGS, None],
            wb_sku=[*SKUS, 20, 40, 50, None],
            oz_sku=[1, 2, 8, 9, None],
            manager=["менеджер 01", "Менеджер 01", None],
            article=ARTICLES[2:],
            note=[
                "две\nстроки",
                'с "кавычками", и\r\nвозвратом',
                " <&> _x000D_ \x07🎁 ",
                "я" * 40_000,
                "",
                None,
            ],
        ),
        "api_pages": _generate_pages(rng),
        "daily_sales": _generate_sales(rng),
        **_generate_loans(rng),
        "wb_cost_sheet": _generate_rows(
            rng, "wb_cost_sheet", 20, sku=[1, 2, 3, 99, None]
        ),
    }


def _generate_rows(
    rng: random.Random, table_name: str, num_rows: int, **choices
) -> list[dict]:
    """Generate random rows plus 10% duplicates. Measures not in ``choices`` get small signed values and nulls."""
    defaults_by_type = {
        AMOUNT: [
            *map(Decimal, ("0", "0.0001", "10.5", "-7.25", "1999.99", "350")),
            None,
        ],
        LONG: [0, 0, 1, 2, 7, -1, None],
    }
    column_values = {
        field.name: choices.get(field.name) or defaults_by_type[field.dataType]
        for field in SCHEMAS[table_name]
    }
    rows = [
        {name: rng.choice(values) for name, values in column_values.items()}
        for _ in range(num_rows)
    ]
    return rows + rows[: num_rows // 10]


def _generate_pages(rng: random.Random) -> list[dict]:
    def make_record(**choices) -> dict:
        return {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() > 0.05
        }

    def make_records(**choices) -> list:
        return [make_record(**choices) for _ in range(10)] + [None]

    timestamps = [
        "2025-03-09T02:30:00Z",
        "2024-11-03T06:30:00.5Z",
        "2024-11-03T06:30:00.500001Z",
        "soon",
        "",
        None,
    ]
    card_choices = {
        "nmID": [*SKUS, 20, 40, 60, None],
        "vendorCode": ["TD1", "TD1", "td1", "TD2", "", None],
        "subjectName": ["Куртки", "Косухи", "", None],
        "brand": ["", "Бренд"],
        "title": TITLES,
        "tags": [
            [],
            None,
            [None],
            [{"name": None}, {"name": "второй"}],
            [{"name": "менеджер 01"}],
            [{"name": ""}],
        ],
        "createdAt": timestamps,
        "updatedAt": timestamps,
    }
    payload_factories = {
        "cards": lambda: {"cards": make_records(**card_choices)},
        "acceptance": lambda: {
            "report": make_records(
                nmID=[*SKUS, 20, None], total=[10, 0.1, -3.5, 1e3, None]
            )
        },
        "offers": lambda: {
            "result": {
                "items": make_records(
                    product_id=[1, 2, 3, None], offer_id=[*ARTICLES[:5], "S-1", None]
                )
            }
        },
        "offer_detail": lambda: {"result": make_record(name=TITLES, sku=[1, 2, None])},
    }
    pages = []
    for kind, make_payload in payload_factories.items():
        valid_bodies = [
            json.dumps(
                make_payload(), ensure_ascii=page % 2 == 0, indent=page % 3 or None
            )
            for page in range(16)
        ]
        for body in valid_bodies + EDGE_CASE_BODIES:
            pages.append(
                {
                    "kind": kind,
                    "org": rng.choice(ORGS),
                    "product_id": rng.choice([1, 2, None]),
                    "body": body,
                }
            )
    rng.shuffle(pages)
    return [
        {**page, "fetch_id": fetch_id, "fetched_at": datetime(2025, 5, 26)}
        for fetch_id, page in enumerate(pages)
    ]


def _generate_sales(rng: random.Random) -> list[dict]:
    def generate_noise(days: int) -> list[int]:
        return [rng.randint(-1, 9) for _ in range(days)]

    series_by_name = {
        **{
            f"{days} days": generate_noise(days)
            for days in (1, 2, 22, 23, 24, 29, 30, 56, 57, 95, 96)
        },
        "zero": [0] * 120,
        "constant": [3] * 120,
        "constant until the hold-out": [3] * 72 + generate_noise(48),
        "straight": list(range(1, 121)),
        "alternating": [1, 5] * 60,
        "accelerating": [day**2 for day in range(40)],
        "widening zigzag": [(-1) ** day * day for day in range(40)],
        "one spike": [0] * 60 + [9] + [0] * 59,
        "spike as training ends": [0] * 51 + [1] + [0] * 6,
        "huge": [10**9 + value for value in generate_noise(120)],
        "seasonal": [
            round(30 + day / 10 + 12 * math.sin(day * math.tau / 24)) + value
            for day, value in enumerate(generate_noise(200))
        ],
    }
    rows = []
    for name, values in series_by_name.items():
        first_day = date(2024, 11, 30) - timedelta(len(values) - rng.choice([1, 1, 3]))
        for day, value in enumerate(values):
            counts = {"sales_count": max(value, 0), "return_count": max(-value, 0)}
            rows.append(
                {
                    "sku": name,
                    "subcategory": name,
                    "sale_date": first_day + timedelta(day),
                    **counts,
                }
            )
    for sku in ("gaps", "more gaps", "Gaps"):
        for day in rng.sample(range(150), 70):
            counts = {
                "sales_count": rng.choice([0, 2, 8, None]),
                "return_count": rng.choice([0, 0, 3, None]),
            }
            subcategory = rng.choice(["gaps", "gaps", "gaps ", None])
            rows.append(
                {
                    "sku": sku,
                    "subcategory": subcategory,
                    "sale_date": date(2024, 12, 31) - timedelta(day),
                    **counts,
                }
            )
    measure_choices = {
        "spp": [0.0, 0.2, NAN, None],
        "price": [999.9, NAN, None],
        "order_count": [0, 0, 4, None],
        "stock": [0, 5, 90, None],
    }
    return [
        {
            **row,
            **{name: rng.choice(values) for name, values in measure_choices.items()},
        }
        for row in rows
    ]


def _generate_loans(rng: random.Random) -> dict[str, list[dict]]:
    applications, outcomes = [], []
    for application_id in range(1200):
        defaulted = int(rng.random() < 0.3)
        rule_values = {rule: rng.choice([0, 0, 1]) for rule in RULES} | {
            "rule_1": None,
            "rule_2": 3,
            "rule_3": rng.choice([-1, 0, 2, 2 + 5 * defaulted, None]),
            "rule_4": rng.choice([defaulted, defaulted, 0, 1]),
            "rule_5": int(application_id == 5),
            "rule_6": rng.choice([0, 1, 2, 2 * defaulted]),
            "rule_7": rng.choice([defaulted, *[None] * 9]),
        }
        rule_values["rule_40"] = rule_values["rule_4"]
        score = rng.choice([100, 149, 150, 500 + 200 * defaulted, 999, None])
        applications.append(
            {
                "application_id": application_id,
                "application_date": rng.choice(DAYS) - timedelta(240),
                "score": score,
                **rule_values,
            }
        )
        outcomes.append(
            {
                "loan_id": (
                    application_id if application_id % 10 else -application_id - 1
                ),
                "decided_at": rng.choice([datetime(2024, 3, 10, 2, 30, 0, 1), None]),
                "loan_serial": rng.choice([0, 0, 0, 1, 4, -1, None]),
                "issued_at": rng.choice([datetime(2024, 1, 1), None]),
                "user_id": rng.choice(["B1", ' "B,2" ', "B\\3\n", "", None]),
                "main_debt": rng.choice([1000.0, 12345.5, NAN, None]),
                "loan_status": rng.choice(
                    ["LoanIssued", "LoanReturned", "loanissued", "Rejected ", "", None]
                ),
                "vendor_score": (
                    INF
                    if application_id == 1
                    else rng.choice(
                        [300.0, 599.5, 700.0 - 100 * defaulted, 850.0, NAN, None]
                    )
                ),
                "fpd_30": rng.choice([defaulted, 0, None]),
                "surplus_60": rng.choice([0.1, NAN, None]),
                "ltv_60": rng.choice([-2.5, 0.5, 1.25 - defaulted, NAN, None]),
                "dpd_20_75": rng.choice([*[defaulted] * 30, 2, *[None] * 6]),
            }
        )
    return {"applications": applications, "outcomes": outcomes}
