"""Test marketplace job outputs, non-default parameters and rerun behaviour."""

import logging
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tallyworks import Period
from tallyworks.definitions import sql_definition
from tallyworks.plans.marketplace import catalog, history, publish, queries, suppliers
from tallyworks.plans.marketplace.report import Report
from tallyworks.plans.marketplace.settings import (
    COMPARISON_PERIOD,
    REFRESH_DATE,
    REPORT_PERIOD,
    TaxRates,
)
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import read_table
from tallyworks.sources.versions import read_published
from tests.support import (
    assert_same_rows,
    list_data_files,
    frame,
    collect_sorted,
    run_sql,
    write_tables,
)

ORG = "Организация 1"
MONDAY = date(2025, 5, 12)
EMPTY_TABLES = {name: [] for name in SCHEMAS}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory):
    """Write a dataset of two products that share 700 in weekly storage fees and 100 in unattributed penalties."""

    def make_finance_row(sku: int, revenue: int, penalty: int) -> dict:
        amounts = {
            "sales_spp": Decimal(revenue),
            "return_spp": Decimal(0),
            "penalty": Decimal(penalty),
        }
        return {"sku": sku, "org": ORG, "date_sales": MONDAY, **amounts}

    snapshot = {
        "created_at": datetime(2025, 5, 12, 9),
        "warehouse_name": "Тула",
        "organization_id": 12,
    }
    cost_row = {
        "sku": 1,
        "purchase_price": Decimal(90),
        "package_full": Decimal(10),
        "rrp": Decimal(400),
    }
    tables = {
        "wb_finance": [
            make_finance_row(0, 100, 100),
            make_finance_row(1, 300, 5),
            make_finance_row(2, 100, 0),
        ],
        "wb_stock": [
            {**snapshot, "sku": 1, "quantity": 30},
            {**snapshot, "sku": 2, "quantity": 70},
        ],
        "wb_weekly": [{"org": ORG, "start_date": MONDAY, "storage": Decimal(700)}],
        "wb_cost_sheet": [cost_row, cost_row],
    }
    return write_tables(tmp_path_factory.mktemp("shop"), **EMPTY_TABLES | tables)


def read_output_table(spark, output_dir, name):
    return spark.read.parquet(f"{output_dir}/{name}")


def test_wb_report_allocates_costs_and_writes_quality_checks(
    spark, small_shop, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        report_df = queries.wb_sku_report(
            spark, small_shop, COMPARISON_PERIOD, str(tmp_path), with_costs=True
        )
    assert collect_sorted(
        report_df, "sku", "storage", "penalty", "cost", "rrp", "mrp"
    ) == [
        (1, 30, 65, 100, 400, 0),
        (2, 70, 20, 0, 0, 0),
    ]
    assert collect_sorted(
        read_output_table(spark, tmp_path, "wb_sku_report_revenue_check"),
        "gap",
        "balanced",
    ) == [(-100, False)]
    assert collect_sorted(
        read_output_table(spark, tmp_path, "wb_sku_report_repeated_articles"),
        "article",
        "sku",
    ) == [(None, 2)]
    assert "revenue_spp differs from its source by -100" in caplog.text


def test_warns_when_fee_period_differs_from_report_period(spark, small_shop, caplog):
    april = Period(date(2025, 4, 1), date(2025, 4, 30))
    with caplog.at_level(logging.WARNING):
        queries.wb_period_pnl(spark, small_shop, april, fee_period=april)
        queries.wb_period_pnl(spark, small_shop, REPORT_PERIOD)
        assert "acceptance" not in caplog.text
        queries.wb_period_pnl(spark, small_shop, april)
    assert (
        "2025-04-01 to 2025-04-30 takes the acceptance fees of 2025-05-12 to 2025-05-18"
        in caplog.text
    )


def test_deductions_reconcile_with_settlement_columns_despite_nulls(spark, tmp_path):
    lines = [
        {
            "sales_op": 100,
            "sales_spp": 80,
            "logistics_full": 30,
            "log_to_wb": 5,
            "commission": 7,
        },
        {
            "return_op": 10,
            "return_spp": 8,
            "logistics_full": 4,
            "log_to_seller": 1,
            "wb_compensations": 2,
        },
    ]
    key = {"sku": 1, "org": ORG, "date_sales": MONDAY}
    finance_rows = [
        key | {name: Decimal(amount) for name, amount in line.items()} for line in lines
    ]
    deductions_df = queries.wb_deductions(
        spark, write_tables(tmp_path, wb_finance=finance_rows)
    )
    assert collect_sorted(
        deductions_df,
        "revenue_op",
        "discount",
        "log_to_wb",
        "log_to_seller",
        "log_sales",
        "payout",
    ) == [(90, 18, 5, 1, 28, 80 - 8 - 30 - 4 - 7 + 2)]


def test_tax_rates_are_configurable(spark, small_shop):
    pnl_df = queries.wb_period_pnl(
        spark, small_shop, rates=TaxRates({ORG: 0.25}, surcharge=0.25)
    )
    assert collect_sorted(pnl_df, "sku", "tax") == [(1, 150), (2, 50)]


@pytest.mark.parametrize("days", [31, 32])
def test_acceptance_fees_are_actual_up_to_a_month_and_allocated_beyond(
    spark, awkward_dir, days
):
    period = Period(date(2025, 1, 1), date(2025, 1, 1) + timedelta(days - 1))
    expected = run_sql(sql_definition("wb_sku_report", period), awkward_dir)
    assert any(expected["acceptance"].to_pylist())
    assert_same_rows(queries.wb_sku_report(spark, awkward_dir, period), expected)


def test_two_period_report_overwrites_previous_run(
    spark, small_shop, awkward_dir, tmp_path
):
    queries.two_period_report(spark, awkward_dir, output_dir=str(tmp_path))
    queries.two_period_report(spark, small_shop, output_dir=str(tmp_path))
    report_df = read_published(spark, str(tmp_path), "two_period_report")
    assert collect_sorted(report_df, "sku", "past_net_revenue", "refreshed_on") == [
        (1, 300, REFRESH_DATE),
        (2, 100, REFRESH_DATE),
    ]
    checks = collect_sorted(
        read_output_table(spark, tmp_path, "two_period_report_revenue_check"),
        "mp",
        "period_start",
        "balanced",
    )
    assert checks == [
        (mp, period.start, mp == "OZ")
        for mp in ("OZ", "WB")
        for period in (REPORT_PERIOD, COMPARISON_PERIOD)
    ]


def test_publish_overwrites_only_target_marketplace_and_period(spark, tmp_path):
    table = publish.report_table(spark, str(tmp_path))

    def publish_and_read(mp: str, period: Period, *articles: str) -> list[tuple]:
        report_df = frame(
            spark, "mp string, article string", *((mp, article) for article in articles)
        )
        version = publish.publish_reports(
            [Report(mp, period, report_df, {}, "revenue")], str(tmp_path), REFRESH_DATE
        )
        return collect_sorted(
            table.read(version, (period.start, period.end, mp)), "article"
        )

    publish_and_read("WB", REPORT_PERIOD, "old", "kept")
    publish_and_read("OZ", REPORT_PERIOD, "withdrawn")
    publish_and_read("WB", COMPARISON_PERIOD, "other period")
    assert publish_and_read("WB", REPORT_PERIOD, "kept", "new") == [("kept",), ("new",)]
    assert publish_and_read("OZ", REPORT_PERIOD) == []
    assert collect_sorted(table.read(), "article") == [
        ("kept",),
        ("new",),
        ("other period",),
    ]


def test_catalog_upsert_is_independent_of_page_order(spark, awkward_dir, tmp_path):
    pages_df = read_table(spark, awkward_dir, "api_pages")
    for batch_filter in ("fetch_id >= 60", "fetch_id < 80", "fetch_id < 30"):
        merged_df = catalog.upsert_catalog(pages_df.where(batch_filter), str(tmp_path))
    assert_same_rows(merged_df, run_sql(sql_definition("wb_catalog"), awkward_dir))


def test_offers_without_valid_detail_are_reported(spark, tmp_path):
    # Synthetic API responses, one of which is truncated.
    responses = [
        (
            "offers",
            None,
            '{"result": {"items": [{"product_id": 1, "offer_id": "a"}, {"product_id": 2, "offer_id": "b"}]}}',
        ),
        ("offer_detail", 1, '{"result": {}}'),
        ("offer_detail", 2, '{"result": {"name": "cut'),
    ]
    pages = [
        {
            "fetch_id": n,
            "org": ORG,
            "kind": kind,
            "product_id": product_id,
            "body": body,
        }
        for n, (kind, product_id, body) in enumerate(responses)
    ]
    offers_df = queries.oz_offer_catalog(
        spark, write_tables(tmp_path, api_pages=pages), str(tmp_path)
    )
    assert collect_sorted(offers_df, "article", "name") == [("a", None), ("b", None)]
    assert collect_sorted(
        read_output_table(spark, tmp_path, "oz_offers_without_detail")
    ) == [(ORG, 2, "b")]


def test_daily_merge_rewrites_only_affected_partitions(spark, awkward_dir, tmp_path):
    finance_df = read_table(spark, awkward_dir, "wb_finance")
    history.merge_daily_finance(
        finance_df.where(
            (col("date_sales") != MONDAY) | (col("sku") != 1) | (col("penalty") > 0)
        ),
        str(tmp_path),
    )
    files_before = list_data_files(tmp_path / "wb_finance_daily")
    for _ in range(2):
        merged_df = history.merge_daily_finance(
            finance_df.where((col("date_sales") == MONDAY) & (col("sku") == 1)),
            str(tmp_path),
        )
    assert_same_rows(
        merged_df, run_sql(sql_definition("finance_daily_merge"), awkward_dir)
    )
    assert {
        path.parent.name
        for path in files_before ^ list_data_files(tmp_path / "wb_finance_daily")
    } == {f"date_sales={MONDAY}"}


def test_backfill_overwrites_only_target_week(spark, awkward_dir, tmp_path):
    finance_df = read_table(spark, awkward_dir, "wb_finance")
    thursday = MONDAY + timedelta(3)
    full_history = history.backfill_weeks(finance_df, str(tmp_path)).toArrow()
    rerun_df = history.backfill_weeks(
        finance_df.limit(0), str(tmp_path), week_of=thursday
    )
    assert set(full_history["week_start"].to_pylist()) - {
        week for week, in collect_sorted(rerun_df, "week_start")
    } == {MONDAY}
    assert_same_rows(
        history.backfill_weeks(finance_df, str(tmp_path), week_of=thursday),
        full_history,
    )


@pytest.mark.parametrize("week_of", [None, MONDAY])
def test_failed_backfill_leaves_weekly_history_intact(
    spark, awkward_dir, tmp_path, week_of
):
    finance_df = read_table(spark, awkward_dir, "wb_finance")
    full_history = (
        history.backfill_weeks(finance_df, str(tmp_path))
        .drop("previous_net_revenue")
        .toArrow()
    )
    failing_df = finance_df.selectExpr(
        "* except (org)", "if(sku >= 0, raise_error('disk full'), org) as org"
    )
    with pytest.raises(Exception, match="disk full"):
        history.backfill_weeks(failing_df, str(tmp_path), week_of)
    assert_same_rows(
        read_published(spark, str(tmp_path), history.WEEKLY_TABLE), full_history
    )


def test_assortment_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = run_sql(
        """SELECT date_trunc('week', created_at)::DATE, warehouse_name, count(*),
            count(DISTINCT sku), count(DISTINCT barcode)
        FROM wb_stock WHERE quantity > 0 AND warehouse_name <> 'Санкт-Петербург Шушары' GROUP BY 1, 2 ORDER BY 1, 2""",
        data_dir,
    )
    estimates = collect_sorted(queries.active_assortment_approx(spark, data_dir))
    for approx_row, exact_row in zip(
        estimates, zip(*exact.to_pydict().values()), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_supplier_mapping_keeps_unmatched_articles(spark):
    articles_df = frame(
        spark,
        "product_id int, marketplace_id int, article string",
        (1, 1, " a "),
        (2, 9, "b"),
        (3, 1, "c"),
    )
    product_rows = [(1, 1, "x"), (1, 1, "y"), (2, 9, "x"), (3, 1, None), (None, 1, "x")]
    products_df = frame(
        spark, "product_id int, supplier_id int, supplier_article string", *product_rows
    )
    lookup_dfs = [
        frame(spark, "id int, name string", (1, name)) for name in ("mill", "WB")
    ]
    mapped_df = suppliers.map_supplier_articles(articles_df, products_df, *lookup_dfs)
    assert collect_sorted(mapped_df) == [
        (None, "b", None),
        ("mill", None, None),
        ("mill", "a", "WB"),
    ]
