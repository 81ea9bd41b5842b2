"""Reconciliation and data quality checks for reports. Findings are persisted and logged but never fail a job."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, count, lit, when

from tallyworks.functions.aggregates import MONEY, total
from tallyworks.operators.prepare import conform_to_schema, union_by_name
from tallyworks.operators.quality import reconcile_totals, find_duplicate_rows
from tallyworks.period import Period
from tallyworks.plans.marketplace.advertising import (
    off_platform_entries,
    is_effective_in,
)
from tallyworks.plans.marketplace.report import Report
from tallyworks.plans.marketplace.settings import UNATTRIBUTED_SKU
from tallyworks.plans.marketplace.wb_stock import compute_daily_stock
from tallyworks.runtime import run_concurrently
from tallyworks.sources.tables import write_table

log = logging.getLogger(__name__)

PERIOD_COLUMNS = ("period_start", "period_end")
ARTICLE_SCHEMA = {
    "mp": "string",
    "article": "string",
    "org": "string",
    "sku": "bigint",
    "revenue_spp": MONEY,
}


def reconcile(report: Report, measures: Sequence[str]) -> DataFrame:
    """Compare report totals with source totals, returning one row per measure."""
    reconciliation = reconcile_totals(
        {name: report.origins[name] for name in measures},
        report.rows,
        report.checked_places,
    )
    return reconciliation.select(lit(report.mp).alias("mp"), "*").withColumns(
        report.period.stamp()
    )


def find_duplicate_articles(reports: Sequence[Report]) -> DataFrame:
    """Return rows that duplicate an article within their report. Null articles are treated as equal."""
    articles = union_by_name(
        conform_to_schema(report.rows, ARTICLE_SCHEMA).withColumns(
            report.period.stamp()
        )
        for report in reports
    )
    duplicates = find_duplicate_rows(
        articles,
        [*PERIOD_COLUMNS, "mp", "article"],
        [asc_nulls_last("org"), asc("sku")],
    )
    return duplicates.select(
        "mp", "article", "occurrence", "org", "sku", "revenue_spp", *PERIOD_COLUMNS
    )


def write_audit_checks(reports: Sequence[Report], output_dir: str, name: str) -> None:
    """Write ``<name>_revenue_check`` and ``<name>_repeated_articles`` for already computed reports."""

    def check_revenue() -> None:
        checks = union_by_name(
            reconcile(report, [report.revenue]) for report in reports
        )
        for check in write_table(checks, output_dir, f"{name}_revenue_check").collect():
            if not check.balanced:
                message = f"{check.measure} differs from its source by {check.gap}"
                log.warning(
                    "%s from %s to %s: %s",
                    check.mp,
                    check.period_start,
                    check.period_end,
                    message,
                )

    def check_duplicates() -> None:
        if duplicate_count := write_table(
            find_duplicate_articles(reports), output_dir, f"{name}_repeated_articles"
        ).count():
            log.warning("%s: %d rows repeat an article", name, duplicate_count)

    run_concurrently(reports[0].rows.sparkSession, check_revenue, check_duplicates)


def audit_off_platform_expenses(
    sheets: DataFrame,
    finance: DataFrame,
    stock: DataFrame,
    ad_stats: DataFrame,
    period: Period,
) -> DataFrame:
    """Summarise manually entered expenses by sheet and status: included in the WB report, or the exclusion reason."""
    sku_sources = (
        finance.where(period.has_day("date_sales")),
        compute_daily_stock(stock, period),
        ad_stats.where(period.has_day("stat_date")),
    )
    reported_skus = (
        union_by_name(df.select("sku") for df in sku_sources)
        .distinct()
        .withColumn("in_report", lit(True))
    )
    exclusion_reason = (
        when(col("entry_date").isNull(), "bad_date")
        .when(~is_effective_in(period), "outside_period")
        .when(col("sku").isNull() | (col("sku") == UNATTRIBUTED_SKU), "no_sku")
    )
    sku_totals = (
        off_platform_entries(sheets)
        .groupBy("sheet", exclusion_reason.alias("flaw"), "sku")
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount"))
    )
    status = coalesce("flaw", when(col("in_report"), "reported"), lit("unknown_sku"))
    return (
        sku_totals.join(reported_skus, "sku", "left")
        .groupBy("sheet", status.alias("fate"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("sku").alias("sku_count"),
            total("amount", MONEY).alias("amount"),
        )
    )
