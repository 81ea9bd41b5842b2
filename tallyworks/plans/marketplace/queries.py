"""Marketplace jobs that read from a directory of input tables.

Jobs that write tables use ``output_dir``, which defaults to a new directory in shared storage.
``fee_period`` is the period for which the ingested WB acceptance fees were requested; a report that uses
them for a different period logs a warning.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators.prepare import union_by_name
from tallyworks.period import Period
from tallyworks.plans.marketplace import (
    advertising,
    assortment,
    audit,
    catalog,
    history,
    oz_ledger,
    oz_report,
    oz_stock,
    pnl,
    publish,
    stockouts,
    wb_charges,
    wb_finance,
    wb_stock,
)
from tallyworks.plans.marketplace.oz_report import OzSources, OzTotals, build_oz_report
from tallyworks.plans.marketplace.report import Report
from tallyworks.plans.marketplace.settings import (
    COMPARISON_PERIOD,
    FEE_PERIOD,
    OZ_TAX,
    PACKAGING_COST,
    REFRESH_DATE,
    REPORT_PERIOD,
    WB_TAX,
    TaxRates,
)
from tallyworks.plans.marketplace.wb_report import WbSources, build_wb_report
from tallyworks.runtime import run_concurrently, materialize, resolve_output_dir
from tallyworks.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def wb_sku_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    output_dir: str | None = None,
    fee_period: Period = FEE_PERIOD,
    with_costs: bool = False,
) -> DataFrame:
    """Publish and validate WB revenue, fees, charges, advertising and stock per organisation and SKU.

    Unit prices are read from ``wb_cost_sheet`` if ``with_costs`` is set, and default to 0 otherwise.
    """
    report = build_wb_report(
        WbSources.read(spark, data_dir, fee_period, with_costs, period), period
    )
    return _publish_and_validate(
        report, resolve_output_dir(spark, output_dir), "wb_sku_report"
    )


def oz_article_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish and validate OZ revenue, charges, advertising and stock per organisation and article."""
    report = _load_oz_report(spark, data_dir, period)
    return _publish_and_validate(
        report, resolve_output_dir(spark, output_dir), "oz_article_report"
    )


def wb_period_pnl(
    spark: SparkSession,
    data_dir: str,
    period: Period = COMPARISON_PERIOD,
    rates: TaxRates = WB_TAX,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Compute WB revenue, tax, expenses and advertising per organisation and SKU."""
    return pnl.wb_pnl(_load_wb_report(spark, data_dir, period, fee_period).rows, rates)


def wb_sku_margin(
    spark: SparkSession,
    data_dir: str,
    period: Period = COMPARISON_PERIOD,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Compute the margin per WB SKU after fees, tax, advertising and cost of goods."""
    pnl_df = wb_period_pnl(spark, data_dir, period, fee_period=fee_period)
    return pnl.sku_margin(pnl_df, read_table(spark, data_dir, "wb_cost_sheet"))


def oz_period_pnl(
    spark: SparkSession,
    data_dir: str,
    period: Period = COMPARISON_PERIOD,
    rates: TaxRates = OZ_TAX,
) -> DataFrame:
    """Compute OZ revenue, tax, expenses and advertising per organisation and article."""
    return pnl.oz_pnl(_load_oz_report(spark, data_dir, period).rows, rates)


def marketplace_report_publish(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    refreshed_on: date = REFRESH_DATE,
    output_dir: str | None = None,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Publish both reports in a common schema, as a new version that overwrites only this period's rows."""
    target_dir = resolve_output_dir(spark, output_dir)
    version = publish.publish_reports(
        _load_both_reports(spark, data_dir, period, fee_period),
        target_dir,
        refreshed_on,
    )
    return publish.report_table(spark, target_dir).read(
        version, (period.start, period.end)
    )


def two_period_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    comparison: Period = COMPARISON_PERIOD,
    refreshed_on: date = REFRESH_DATE,
    output_dir: str | None = None,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Run the main job: publish both marketplaces' current measures alongside the comparison period's P&L."""
    span = period.spanning(comparison)
    wb = WbSources.read(spark, data_dir, fee_period, span=span)
    oz = OzSources.read(spark, data_dir, span)
    published = publish.publish_period_comparison(
        wb, oz, period, comparison, resolve_output_dir(spark, output_dir), refreshed_on
    )
    return published.drop("refreshed_on")


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every WB product card in the ingested API pages, with its manager."""
    return catalog.flatten_cards(read_table(spark, data_dir, "api_pages"))


def card_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product card a subcategory based on keywords in its title."""
    return product_cards(spark, data_dir).select(
        "fetch_id", "card_no", "sku", "title", "subject", catalog.subcategory()
    )


def wb_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the ingested API pages into the catalogue table and return the latest card per SKU."""
    return catalog.upsert_catalog(
        read_table(spark, data_dir, "api_pages"), resolve_output_dir(spark, output_dir)
    )


def wb_card_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct descriptions of each WB SKU, to identify conflicting cards."""
    return catalog.card_variants(read_table(spark, data_dir, "api_pages"))


def wb_acceptance_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actual WB acceptance fees per organisation and SKU."""
    return wb_charges.sum_acceptance_fees(read_table(spark, data_dir, "api_pages"))


def oz_offer_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the OZ catalogue, plus a separate table of offers whose detail page must be refetched."""
    target_dir = resolve_output_dir(spark, output_dir)
    offers = write_table(
        catalog.offer_catalog(read_table(spark, data_dir, "api_pages")),
        target_dir,
        "oz_offer_catalog",
    )
    offers_without_detail = offers.where(~col("has_detail")).select(
        "org", "product_id", "article"
    )
    if missing_count := write_table(
        offers_without_detail, target_dir, "oz_offers_without_detail"
    ).count():
        log.warning("%d OZ offers have no usable detail page", missing_count)
    return offers.drop("has_detail")


def finance_daily_merge(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge settlement lines dated on or after ``since`` into the stored daily WB totals.

    If ``since`` is None, run an initial load up to the end of the comparison week, followed by an
    incremental refresh from the start of that week.
    """
    finance = read_table(spark, data_dir, "wb_finance")
    target_dir = resolve_output_dir(spark, output_dir)
    if since is None:
        history.merge_daily_finance(
            finance.where(col("date_sales") <= COMPARISON_PERIOD.end), target_dir
        )
        since = COMPARISON_PERIOD.start
    return history.merge_daily_finance(
        finance.where(col("date_sales") >= since), target_dir
    )


def weekly_revenue_backfill(
    spark: SparkSession,
    data_dir: str,
    week_of: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill weekly WB revenue, units and tax for the full history, or reprocess a single week."""
    finance = read_table(
        spark, data_dir, "wb_finance", Period.week_of(week_of) if week_of else None
    )
    return history.backfill_weeks(
        finance, resolve_output_dir(spark, output_dir), week_of
    )


def wb_finance_rollup(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate WB settlement lines per organisation and SKU."""
    return wb_finance.aggregate_finance(
        read_table(spark, data_dir, "wb_finance", period), period
    )


def wb_deductions(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Break down own-price revenue into deductions, compensations and payout per organisation and SKU."""
    return wb_finance.compute_deductions(wb_finance_rollup(spark, data_dir, period))


def wb_penalty_spread(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return each WB product's direct penalties plus its revenue-weighted share of unattributed penalties."""
    rollup = materialize(
        wb_finance_rollup(spark, data_dir, period).select(
            "org", "sku", "revenue_spp", "penalty"
        )
    )
    return wb_finance.allocate_penalties(rollup).select(
        "org", "sku", "revenue_spp", "own_penalty", "revenue_share", "penalty"
    )


def wb_sku_shares(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Rank all WB SKUs by revenue, with individual and cumulative revenue shares."""
    return wb_finance.rank_skus_by_revenue(
        read_table(spark, data_dir, "wb_finance", period), period
    )


def assortment_abc_xyz(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    limits: assortment.ClassThresholds = assortment.CLASS_THRESHOLDS,
) -> DataFrame:
    """Classify both marketplaces' products by revenue contribution (ABC) and weekly sales variability (XYZ)."""
    finance, ledger = (
        read_table(spark, data_dir, name, period)
        for name in ("wb_finance", "oz_ledger")
    )
    return assortment.classify_assortment(
        assortment.aggregate_weekly_by_product(finance, ledger, period), period, limits
    )


def wb_ad_stats_daily(
    spark: SparkSession, data_dir: str, since: date = REPORT_PERIOD.start
) -> DataFrame:
    """Return WB advertising statistics per day, campaign and SKU, with the campaign's organisation."""
    stats, campaigns = (
        read_table(spark, data_dir, name) for name in ("wb_ad_stats", "wb_ad_ids")
    )
    return advertising.daily_campaign_stats(
        stats, advertising.campaign_owners(campaigns), since
    )


def wb_ad_spend(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Sum on-platform and off-platform advertising spend per WB SKU."""
    stats, sheets = (
        read_table(spark, data_dir, name, period)
        for name in ("wb_ad_stats", "sheet_rows")
    )
    return advertising.wb_spend(stats, sheets, period)


def wb_warehouse_stock(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return each day's latest WB stock snapshot per SKU and warehouse."""
    return wb_stock.get_warehouse_stock(
        read_table(spark, data_dir, "wb_stock", period), period
    )


def wb_stock_daily(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute WB stock on hand and stock shares per day, SKU and organisation."""
    return wb_stock.with_stock_shares(_load_wb_daily_stock(spark, data_dir, period))


def wb_stock_calendar(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return WB stock for every SKU and day, interpolating missing days."""
    return wb_stock.build_stock_calendar(
        _load_wb_daily_stock(spark, data_dir, period), period
    )


def wb_stock_levels(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute closing and average WB stock per SKU."""
    return wb_stock.compute_stock_levels(
        _load_wb_daily_stock(spark, data_dir, period), period
    )


def wb_stockout_losses(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the stockout intervals of each WB SKU, with estimated lost units and sales."""
    snapshots, finance = (
        read_table(spark, data_dir, name, period) for name in ("wb_stock", "wb_finance")
    )
    return stockouts.estimate_stockout_losses(snapshots, finance, period)


def active_assortment_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of in-stock SKUs and sizes per WB warehouse and week."""
    return wb_stock.estimate_active_assortment(read_table(spark, data_dir, "wb_stock"))


def wb_daily_rates(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    tolerance: int | None = None,
) -> DataFrame:
    """Compute the effective daily transit, acceptance and storage rates per organisation."""
    return wb_charges.compute_daily_rates(
        read_table(spark, data_dir, "wb_weekly"), period, tolerance
    )


def wb_allocated_costs(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Allocate weekly WB charges to SKUs by their daily share of the organisation's stock."""
    return wb_charges.allocate_costs_by_sku(
        _load_wb_daily_stock(spark, data_dir, period),
        wb_daily_rates(spark, data_dir, period),
    )


def wb_contained_charges(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Sum the weekly WB charge reports that fall entirely within the period."""
    return wb_charges.sum_charges_within_period(
        read_table(spark, data_dir, "wb_weekly"), period
    )


def oz_ledger_revenue(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate OZ orders, units, sales, returns and discount per article, SKU and organisation."""
    ledger = read_table(spark, data_dir, "oz_ledger", period)
    return oz_ledger.ledger_totals(ledger, period, oz_ledger.REVENUE_MEASURES)


def oz_ledger_charges(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate OZ commission, logistics, storage and other charges per article, SKU and organisation."""
    ledger = read_table(spark, data_dir, "oz_ledger", period)
    return oz_ledger.ledger_totals(ledger, period, oz_ledger.CHARGE_MEASURES)


def ledger_coverage_audit(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Report which OZ accrual types are unclassified or double-counted."""
    return oz_ledger.audit_coverage(
        read_table(spark, data_dir, "oz_ledger", period), period
    )


def oz_stock_daily(
    spark: SparkSession, data_dir: str, since: date = REPORT_PERIOD.start
) -> DataFrame:
    """Compute OZ stock per day, organisation and article."""
    return oz_stock.stock_by_day(read_table(spark, data_dir, "oz_stock"), since)


def oz_stock_levels(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute closing and average OZ stock per article, using observed days only."""
    return oz_stock.article_stock_levels(
        read_table(spark, data_dir, "oz_stock", period), period
    )


def oz_ad_spend(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Sum on-platform advertising spend per OZ SKU."""
    return advertising.oz_spend(read_table(spark, data_dir, "sheet_rows"), period)


def oz_article_facts(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Combine OZ ledger totals, stock and advertising per size-level article and organisation."""
    return OzTotals.of(OzSources.read(spark, data_dir, period), period).facts()


def oz_reallocated_costs(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Allocate pooled OZ charges to articles by revenue or average stock."""
    facts = materialize(oz_article_facts(spark, data_dir, period))
    return oz_report.reallocate_charges(facts).select(
        "article", "org", *oz_report.POOLED_CHARGES
    )


def oz_allocation_shares(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the revenue and stock shares used to allocate charges to each OZ article."""
    return oz_report.allocation_shares(
        materialize(oz_article_facts(spark, data_dir, period))
    )


def oz_order_value(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute the realised unit price and order value per OZ article."""
    ledger, pages = (
        read_table(spark, data_dir, name, period) for name in ("oz_ledger", "api_pages")
    )
    return oz_report.order_value(ledger, pages, period)


def oz_unit_costs(
    spark: SparkSession, data_dir: str, packaging: float = PACKAGING_COST
) -> DataFrame:
    """Compute the mean purchase and packaging cost per manager and OZ article."""
    return pnl.unit_costs(read_table(spark, data_dir, "sheet_rows"), packaging)


def oz_article_margin(
    spark: SparkSession, data_dir: str, period: Period = COMPARISON_PERIOD
) -> DataFrame:
    """Compute the margin per OZ article after fees, tax, advertising and cost of goods."""
    sources = OzSources.read(spark, data_dir, period)
    totals = OzTotals.of(sources, period)
    facts = materialize(totals.facts())
    return pnl.article_margin(
        pnl.oz_pnl(totals.report(facts).rows), facts, sources.sheets
    )


def manager_pnl(
    spark: SparkSession,
    data_dir: str,
    period: Period = COMPARISON_PERIOD,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Compute the WB P&L per manager and subcategory."""
    return pnl.pnl_by_manager(_load_wb_report(spark, data_dir, period, fee_period).rows)


def report_reconciliation(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Reconcile both reports' revenue and ad spend with their sources to detect lost or double-counted amounts."""
    reports = _load_both_reports(spark, data_dir, period, fee_period)
    return union_by_name(
        audit.reconcile(report, list(report.origins)) for report in reports
    ).drop(*audit.PERIOD_COLUMNS)


def duplicate_articles(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Return rows that duplicate an article already present in the same marketplace's report."""
    return audit.find_duplicate_articles(
        _load_both_reports(spark, data_dir, period, fee_period)
    ).drop(*audit.PERIOD_COLUMNS)


def wb_lost_spend(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Audit which manually entered off-platform expenses the WB report includes, and why others are excluded."""
    table_names = "sheet_rows", "wb_finance", "wb_stock", "wb_ad_stats"
    return audit.audit_off_platform_expenses(
        *(read_table(spark, data_dir, name, period) for name in table_names), period
    )


def _load_wb_daily_stock(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return wb_stock.compute_daily_stock(
        read_table(spark, data_dir, "wb_stock", period), period
    )


def _load_wb_report(
    spark: SparkSession, data_dir: str, period: Period, fee_period: Period
) -> Report:
    return build_wb_report(
        WbSources.read(spark, data_dir, fee_period, span=period), period
    )


def _load_oz_report(spark: SparkSession, data_dir: str, period: Period) -> Report:
    return build_oz_report(OzSources.read(spark, data_dir, period), period)


def _load_both_reports(
    spark: SparkSession, data_dir: str, period: Period, fee_period: Period
) -> list[Report]:
    return run_concurrently(
        spark,
        lambda: _load_wb_report(spark, data_dir, period, fee_period),
        lambda: _load_oz_report(spark, data_dir, period),
    )


def _publish_and_validate(report: Report, output_dir: str, name: str) -> DataFrame:
    published = report.published(output_dir, name)
    audit.write_audit_checks([published], output_dir, name)
    return published.rows
