"""Tests for jobs on small inputs with hand-calculated results. All products, people and loans are synthetic."""

import json
import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tallyworks import Period
from tallyworks.jobs import JOBS
from tallyworks.plans.marketplace.assortment import ClassThresholds
from tallyworks.plans.scoring.borrowers import build_borrower_histories
from tallyworks.sources.schemas import SCHEMAS
from tests.support import collect_sorted, write_tables

ORG = "Организация 1"
MONDAY = date(2025, 5, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and collects its sorted rows. Unspecified input tables are empty."""

    def run_job(job_name: str, *job_args, **tables: list[dict]) -> list[tuple]:
        return collect_sorted(
            JOBS[job_name](
                spark,
                write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []) | tables),
                *job_args,
            )
        )

    return run_job


def date_at_offset(day_offset: int) -> date:
    return MONDAY + timedelta(day_offset)


def datetime_at_offset(day_offset: int, hour: int = 12) -> datetime:
    return datetime.combine(date_at_offset(day_offset), time(hour))


def make_sale(
    sku: int, units: int, amount: int, on: int = 0, org: str = ORG, commission: int = 0
) -> dict:
    amounts = {
        "sales_spp": amount,
        "sales_op": amount,
        "return_spp": 0,
        "return_op": 0,
        "commission": commission,
    }
    row = {
        "sku": sku,
        "org": org,
        "date_sales": date_at_offset(on),
        "sales_count": units,
        "return_count": 0,
    }
    return row | {column: Decimal(value) for column, value in amounts.items()}


def make_score_rows(loans: list[tuple]) -> list[dict]:
    return [
        {"application_id": n, "application_date": MONDAY, "score": loan[0]}
        for n, loan in enumerate(loans)
    ]


def test_sku_margin_deducts_mean_cost_of_goods(run):
    finance = [
        make_sale(1, 4, 1000, commission=200),
        make_sale(1, -1, -100, org="other"),
        make_sale(2, 3, 500),
    ]
    costs = [{"sku": 1, "purchase_price": Decimal(90), "package_full": Decimal(10)}] * 2
    costs += [
        {"sku": 1, "package_full": Decimal(10)},
        {"sku": 9, "purchase_price": Decimal(5)},
        {},
    ]
    assert run("wb_sku_margin", wb_finance=finance, wb_cost_sheet=costs) == [
        approx(("other", 1, None, -1, 70, -93, -70, 0, -23)),
        approx((ORG, 1, None, 4, 70, 1000 - 120 - 200, 280, 0, 400)),
        approx((ORG, 2, None, 3, None, 440, 0, 3, 440)),
    ]


def test_manager_pnl_counts_distinct_skus_across_organisations(run):
    card_attributes = {
        "subjectName": "Куртки",
        "brand": "B",
        "title": "Куртка зимняя",
        "tags": [{"name": "Аня"}],
    }
    body = json.dumps(
        {
            "cards": [
                {"nmID": sku, "vendorCode": f"a{sku}", **card_attributes}
                for sku in (1, 2)
            ]
        }
    )
    assert run(
        "manager_pnl",
        wb_finance=[
            make_sale(1, 4, 1000, commission=200),
            make_sale(1, 1, 100, org="other"),
            make_sale(2, 2, 300),
            make_sale(3, 1, 50),
        ],
        wb_ad_stats=[
            {"external_id": 1, "stat_date": MONDAY, "sku": 2, "stat_sum": Decimal(30)}
        ],
        api_pages=[
            {
                "fetch_id": 1,
                "kind": "cards",
                "org": ORG,
                "fetched_at": datetime_at_offset(0),
                "body": body,
            }
        ],
    ) == [
        (
            "Аня",
            "Куртки зимние",
            2,
            1400,
            1400,
            7,
            approx(120 + 7 + 36),
            200,
            30,
            approx(1007),
        ),
        ("нет менеджера", None, 1, 50, 50, 1, approx(6), 0, 0, approx(44)),
    ]


def test_expenses_are_classified_by_first_matching_rule(run):
    expenses = [
        *[("giveaways", "11.05.2025", 1, 10)] * 2,
        ("giveaways", "25/12/24", 1, None),
        ("giveaways", "12.05.2025", None, 20),
        ("giveaways", "31.02.2025", 1, 40),
        ("blogger_ads", "2025-03-01", 0, 80),
        ("blogger_ads", "2025-03-01", None, 1),
        ("blogger_ads", "2025-03-01", 2, -5),
        ("oz_ads", "01.03.2025", 1, 999),
    ]
    sheet_rows = [
        {
            "sheet": sheet,
            "date_text": date_text,
            "wb_sku": sku,
            "amount": amount and Decimal(amount),
        }
        for sheet, date_text, sku, amount in expenses
    ]
    assert run(
        "wb_lost_spend", sheet_rows=sheet_rows, wb_finance=[make_sale(1, 1, 1)]
    ) == [
        ("blogger_ads", "no_sku", 2, 1, 81),
        ("blogger_ads", "unknown_sku", 1, 1, -5),
        ("giveaways", "bad_date", 1, 1, 40),
        ("giveaways", "outside_period", 1, 0, 20),
        ("giveaways", "reported", 3, 1, 20),
    ]


def test_stock_cover_computes_days_of_cover_and_shortfall(run):
    columns = ("sku", "sale_date", "sales_count", "return_count", "stock")
    rows = [
        *[
            ("old", date_at_offset(-48), 500, 0, 0),
            ("old", date_at_offset(-47), 30, 6, 0),
            ("old", date_at_offset(0), 9, None, 10),
        ],
        *[
            ("young", date_at_offset(-6), 2, 0, 0),
            ("young", date_at_offset(0), 1, 0, 6),
            ("young", date_at_offset(1), 99, 0, 0),
        ],
        *[
            ("returned", date_at_offset(0), 0, 2, 5),
            ("uncounted", date_at_offset(0), 1, 0, None),
            ("ended", date_at_offset(-1), 1, 0, 5),
        ],
    ]
    assert run(
        "sku_stock_cover", MONDAY, daily_sales=[dict(zip(columns, row)) for row in rows]
    ) == [
        ("old", 10, 0.5, 20, 14),
        ("returned", 5, -2, None, 0),
        ("young", 6, approx(3 / 7), approx(14), 15),
    ]


def test_discrimination_metrics_for_internal_and_vendor_scores(run):
    loans = [
        (900, 400.0, 1, 0),
        (500, 700.0, 1, 0),
        (500, 600.0, 0, 0),
        (200, math.nan, 0, None),
        (100, 300.0, 2, 0),
    ]
    assert run(
        "score_discrimination",
        applications=make_score_rows(loans),
        outcomes=[
            {
                "loan_id": n,
                "vendor_score": vendor_score,
                "dpd_20_75": label,
                "loan_serial": serial,
            }
            for n, (_, vendor_score, label, serial) in enumerate(loans)
        ],
    ) == [
        ("all", "score", 2, 2, 3.5 / 4, 0.5),
        ("all", "vendor_score", 2, 1, 0.5, 0.5),
        ("first", "score", 2, 1, 0.75, 0.5),
        ("first", "vendor_score", 2, 1, 0.5, 0.5),
        ("repeat", "score", 0, 1, None, None),
        ("repeat", "vendor_score", 0, 0, None, None),
    ]


def test_abc_xyz_classification_uses_preceding_revenue_share_and_complete_weeks(run):
    finance = [
        make_sale(1, 5, 400),
        make_sale(1, 5, 390, on=13),
        make_sale(1, 99, 10, on=14),
        make_sale(0, 1, 9999),
        make_sale(7, 1, 5, on=-2),
    ]
    finance += [
        make_sale(2, 3, 75),
        make_sale(2, 1, 0, on=7),
        make_sale(3, 2, 75, on=8),
        make_sale(4, 1, 50, on=-1),
        make_sale(5, -1, -30),
    ]
    accrual = {
        "accrual_date": MONDAY,
        "accrual_type": "Выручка",
        "quantity": 1,
        "amount": Decimal(10),
    }
    ledger = [
        accrual | {"article": article}
        for article in ("coat-red-42", "coat-red-44", "нет-0", None)
    ]
    period = Period(date_at_offset(-1), date_at_offset(15))
    assert run("assortment_abc_xyz", period, wb_finance=finance, oz_ledger=ledger) == [
        ("OZ", "coat-red", 20, 0, "A", 1, "Z"),
        ("WB", "1", 800, 0, "A", 0, "X"),
        ("WB", "2", 75, 0.8, "B", 0.5, "Y"),
        ("WB", "3", 75, 0.8, "B", 1, "Z"),
        ("WB", "4", 50, 0.95, "C", None, "Z"),
        ("WB", "5", -30, None, "C", None, "Z"),
    ]
    relaxed_threshold_rows = run(
        "assortment_abc_xyz",
        period,
        ClassThresholds((0.9, 1), (0.6, 2)),
        wb_finance=finance,
    )
    assert [row[4] + row[6] for row in relaxed_threshold_rows] == [
        "AX",
        "AX",
        "AY",
        "BZ",
        "CZ",
    ]


def test_stockout_periods_and_estimated_losses(run):
    def make_snapshot(
        sku: int, on: int, quantity: int | None, hour: int = 12, warehouse: str = "Тула"
    ) -> dict:
        return {
            "sku": sku,
            "created_at": datetime_at_offset(on, hour),
            "quantity": quantity,
            "warehouse_name": warehouse,
        }

    stock = [
        make_snapshot(1, 1, 5),
        make_snapshot(1, 3, 9, hour=8),
        make_snapshot(1, 3, 0),
        make_snapshot(1, 4, -1),
        make_snapshot(1, 6, 2),
    ]
    stock += [
        make_snapshot(1, 7, 0, warehouse="Санкт-Петербург Шушары"),
        make_snapshot(1, 9, 0),
        make_snapshot(2, 8, None),
    ]
    finance = [
        make_sale(1, 99, 999),
        make_sale(1, 6, 600, on=2),
        make_sale(1, 4, 400, on=8, org="other"),
        make_sale(1, 1, 50, on=5),
    ]
    finance += [
        make_sale(1, 3, 100, on=9),
        make_sale(2, 1, 10, on=9),
        make_sale(3, 1, 10, on=1),
    ]
    assert run(
        "wb_stockout_losses",
        Period(date_at_offset(0), date_at_offset(9)),
        wb_stock=stock,
        wb_finance=finance,
    ) == [
        (
            1,
            date_at_offset(3),
            date_at_offset(5),
            3,
            False,
            1,
            2,
            3 * 2 - 1,
            3 * 200 - 50,
        ),
        (1, date_at_offset(9), date_at_offset(9), 1, True, 3, 2, 0, 100),
        (2, date_at_offset(8), date_at_offset(9), 2, True, 1, None, None, None),
    ]


def test_cutoff_backtest_flags_pareto_optimal_policies(run):
    loans = [
        (100, 700.0, "LoanIssued", 0, 1.5),
        (200, 700.0, "LoanReturned", 1, 0.5),
        (199, 699.5, "LoanIssued", 0, math.inf),
        (150, 500.0, None, 1, 9.0),
        (300, 900.0, "LoanIssued", 1, 0.0),
        (100, math.nan, "LoanIssued", 1, 0.0),
    ]
    columns = ("vendor_score", "loan_status", "dpd_20_75", "ltv_60")
    assert run(
        "score_cutoff_policies",
        *([100, 200, 250, 300], [500, 700], 1),
        applications=make_score_rows(loans),
        outcomes=[
            {"loan_id": n, **dict(zip(columns, row[1:]))} for n, row in enumerate(loans)
        ],
    ) == [
        (100, 500, 0, 0, 4, 0, None, None, False),
        (100, 700, 0, 0, 4, 0, None, None, False),
        (200, 500, 3, 1, 2, 2, 0, 1.5, True),
        (200, 700, 1, 0, 3, 1, 0, 1.5, False),
        (250, 500, 4, 1, 1, 3, 1 / 3, 1, True),
        (250, 700, 2, 0, 2, 2, 0.5, 1, False),
        (300, 500, 4, 1, 1, 3, 1 / 3, 1, True),
        (300, 700, 2, 0, 2, 2, 0.5, 1, False),
    ]


def test_borrower_history_is_point_in_time_correct(run):
    def make_loan(loan_id: int, on: int, debt: float, label: int) -> dict:
        issued_fields = {
            "loan_status": "LoanIssued",
            "main_debt": debt,
            "dpd_20_75": label,
            "issued_at": datetime_at_offset(on),
        }
        return {
            "loan_id": loan_id,
            "user_id": "u",
            "decided_at": datetime_at_offset(on),
            **issued_fields,
        }

    application_day_offsets = {2: 12, 3: 0, 4: 75, 5: 76, 6: 90, 7: 91, 8: 91}
    assert run(
        "borrower_history",
        applications=[
            {"application_id": app_id, "application_date": date_at_offset(offset)}
            for app_id, offset in application_day_offsets.items()
        ],
        outcomes=[
            make_loan(1, 0, 100.0, 1),
            make_loan(2, 10, 50.0, 0),
            *({"loan_id": n, "user_id": "u"} for n in range(3, 8)),
        ],
    ) == [
        (2, "u", 1, 1, 1, 100, 12, 0, 0),
        (3, "u", 0, 0, 0, 0, None, 0, 0),
        (4, "u", 2, 2, 2, 150, 65, 0, 0),
        (5, "u", 2, 2, 2, 150, 66, 1, 1),
        (6, "u", 2, 2, 2, 150, 80, 2, 1),
        (7, "u", 2, 1, 2, 150, 81, 2, 1),
        (8, None, 0, 0, 0, 0, None, 0, 0),
    ]


def test_borrower_history_avoids_join_explosion_on_skewed_key(spark):
    loans = spark.range(300_000).selectExpr(
        *(
            "id as application_id",
            "date_add(date '2024-01-01', int(id div 3000)) as application_date",
            "id as loan_id",
        ),
        *(
            "string(if(id % 3 = 0, 0, id)) as user_id",
            "cast(application_date as timestamp_ntz) as decided_at",
        ),
        *(
            "decided_at as issued_at",
            "'LoanIssued' as loan_status",
            "1D as main_debt",
            "0 as dpd_20_75",
        ),
    )
    histories = build_borrower_histories(
        loans.select(loans.columns[:2]), loans.drop(*loans.columns[:2])
    )
    assert tuple(
        histories.selectExpr("sum(prior_loans)", "max(recent_decisions)").first()
    ) == (4950 * 10**6, 90_000)
