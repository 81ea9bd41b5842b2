"""Publish both marketplaces to one table, for a single period or as a period-over-period comparison."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.functions.aggregates import MONEY, REAL, UNITS
from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.prepare import conform_to_schema, union_by_name
from tallyworks.period import Period
from tallyworks.plans.marketplace.audit import write_audit_checks
from tallyworks.plans.marketplace.catalog import article_owners
from tallyworks.plans.marketplace.oz_report import OzSources, build_oz_report
from tallyworks.plans.marketplace.pnl import PNL_LINE_TYPES, oz_pnl, wb_pnl
from tallyworks.plans.marketplace.report import Report
from tallyworks.plans.marketplace.wb_report import (
    Groundwork,
    WbSources,
    build_wb_report,
)
from tallyworks.runtime import run_concurrently, materialize, materialize_all
from tallyworks.sources.versions import Version, VersionedTable, publish_table

KEY = {"mp": "string", "org": "string", "article": "string", "sku": "bigint"}
# Published schema. Measures that do not apply to a marketplace are null, not 0.
REPORT_SCHEMA = {
    **KEY,
    "subject": "string",
    **dict.fromkeys(
        ("orders", "sales_count", "sales_with_return", "return_count"), UNITS
    ),
    **dict.fromkeys(
        ("sales_spp", "return_spp", "discount", "commission", "log_sales"), MONEY
    ),
    **dict.fromkeys(("internal_ads", "outside_ads", "promotion"), MONEY),
    **dict.fromkeys(
        ("log_to_seller", "log_inbound", "storage", "acceptance", "penalty"), REAL
    ),
    **dict.fromkeys(("other_services", "reviews", "closing_stock", "avg_stock"), REAL),
}
PAST_COLUMN_NAMES = {name: f"past_{name}" for name in PNL_LINE_TYPES}
PAST_REPORT_SCHEMA = KEY | {
    PAST_COLUMN_NAMES[name]: data_type for name, data_type in PNL_LINE_TYPES.items()
}


def report_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table of published reports, partitioned by period and marketplace."""
    return VersionedTable(
        spark, output_dir, "marketplace_report", ("period_start", "period_end", "mp")
    )


def publish_reports(
    reports: Sequence[Report],
    output_dir: str,
    refreshed_on: date,
    label: str | None = None,
) -> Version:
    """Atomically overwrite the ``report_table`` partitions for the reports' periods and marketplaces."""

    def build_partition(report: Report) -> DataFrame:
        return conform_to_schema(report.rows, REPORT_SCHEMA).withColumns(
            {**report.period.stamp(), "refreshed_on": lit(refreshed_on)}
        )

    partitions = {
        (report.period.start, report.period.end, report.mp): build_partition(report)
        for report in reports
    }
    return report_table(reports[0].rows.sparkSession, output_dir).publish(
        partitions, label
    )


def publish_period_comparison(
    wb_sources: WbSources,
    oz_sources: OzSources,
    period: Period,
    comparison: Period,
    output_dir: str,
    refreshed_on: date,
) -> DataFrame:
    """Publish each product's current measures alongside its P&L for the comparison period.

    The four underlying reports are computed once each and reused for the output table and its audit
    checks. Catalogue parsing and daily WB stock aggregation run once for both periods.
    """
    spark = wb_sources.finance.sparkSession

    def build_period_reports(
        build_report: Callable[..., Report],
        sources: WbSources | OzSources,
        shared_inputs: object,
    ) -> list[Report]:
        return run_concurrently(
            spark,
            lambda: build_report(sources, period, shared_inputs).materialized(),
            lambda: build_report(sources, comparison, shared_inputs).materialized(),
        )

    wb_shared_inputs = wb_sources.groundwork(period.spanning(comparison))
    wb_reports, oz_reports = run_concurrently(
        spark,
        lambda: build_period_reports(
            build_wb_report, wb_sources, Groundwork(*materialize_all(*wb_shared_inputs))
        ),
        lambda: build_period_reports(
            build_oz_report, oz_sources, materialize(article_owners(oz_sources.pages))
        ),
    )
    reports = [*wb_reports, *oz_reports]
    wb_current_df, wb_past_df, oz_current_df, oz_past_df = (
        report.rows for report in reports
    )
    current_df = union_by_name(
        conform_to_schema(df, REPORT_SCHEMA) for df in (wb_current_df, oz_current_df)
    )
    past_pnl_dfs = (
        wb_pnl(wb_past_df, labels=tuple(KEY)),
        oz_pnl(oz_past_df, labels=("mp", "org", "article")),
    )
    past_df = union_by_name(
        conform_to_schema(df, PAST_REPORT_SCHEMA, PAST_COLUMN_NAMES)
        for df in past_pnl_dfs
    )
    joined_df = join_null_safe(current_df, past_df, list(KEY), "full").withColumns(
        {
            **period.stamp(),
            **comparison.stamp("past"),
            "refreshed_on": lit(refreshed_on),
        }
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: publish_table(joined_df, output_dir, "two_period_report"),
        lambda: write_audit_checks(reports, output_dir, "two_period_report"),
    )
    return published_df
