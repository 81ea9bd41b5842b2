"""Daily and weekly WB history tables that support incremental refresh."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, datediff, expr, lag, when

from tallyworks.functions.aggregates import MONEY, UNITS, total, sum_measures
from tallyworks.functions.dates import week_start
from tallyworks.period import Period
from tallyworks.plans.marketplace.pnl import (
    PNL_LINE_TYPES,
    WB_LINE_FORMULAS,
    compute_tax,
)
from tallyworks.plans.marketplace.settings import UNATTRIBUTED_SKU, WB_TAX, TaxRates
from tallyworks.plans.marketplace.wb_finance import DERIVED_AMOUNTS, DERIVED_COUNTS
from tallyworks.sources.merging import MergedTable, upsert_by
from tallyworks.sources.versions import VersionedTable

DAILY_KEY = ("date_sales", "org", "sku")
WEEKLY_TABLE = "wb_weekly_revenue"


def merge_daily_finance(extract_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert an extract's daily totals into ``wb_finance_daily`` and return the full table.

    Source rows have no ID, so overlapping extracts cannot be deduplicated at row level. New totals
    replace existing ones instead, and only the date partitions in the extract are rewritten.
    """
    daily_df = extract_df.groupBy(*DAILY_KEY).agg(
        count("*").alias("line_count"),
        *sum_measures(("sales_spp", "return_spp", "commission", "penalty"), MONEY),
        *sum_measures(("sales_count", "return_count"), UNITS),
    )
    table = MergedTable(
        extract_df.sparkSession,
        output_dir,
        "wb_finance_daily",
        daily_df.schema,
        partition_by="date_sales",
    )
    table.merge(daily_df, upsert_by(*DAILY_KEY))
    return table.read()


def weekly_revenue(finance_df: DataFrame, rates: TaxRates = WB_TAX) -> DataFrame:
    """Compute the revenue, units and tax P&L lines per week, organisation and SKU."""
    weekly_df = (
        finance_df.where(col("sku") != UNATTRIBUTED_SKU)
        .groupBy(week_start("date_sales").alias("week_start"), "org", "sku")
        .agg(
            *sum_measures(("sales_spp", "return_spp"), MONEY),
            total(DERIVED_AMOUNTS["discount"], MONEY).alias("discount"),
            total(DERIVED_COUNTS["sales_with_return"], UNITS).alias(
                "sales_with_return"
            ),
        )
    )
    pnl_columns = [
        expr(WB_LINE_FORMULAS[name]).cast(PNL_LINE_TYPES[name]).alias(name)
        for name in ("net_revenue", "own_price_revenue", "net_units")
    ]
    return weekly_df.select("week_start", "org", "sku", *pnl_columns).withColumn(
        "tax", compute_tax(col("net_revenue"), rates)
    )


def backfill_weeks(
    finance_df: DataFrame,
    output_dir: str,
    week_of: date | None = None,
    rates: TaxRates = WB_TAX,
) -> DataFrame:
    """Publish all weeks, or only the week containing ``week_of``, and return the full history.

    Publishing is atomic: readers see all weeks of a run or none, and a failed run leaves the history intact.
    The previous week's revenue is derived at read time, so rerunning a week keeps the next one consistent.
    """
    table = VersionedTable(
        finance_df.sparkSession, output_dir, WEEKLY_TABLE, ["week_start"]
    )
    if week_of is None:
        version = table.publish_occurring(weekly_revenue(finance_df, rates))
    else:
        week = Period.week_of(week_of)
        version = table.publish(
            {
                (week.start,): weekly_revenue(
                    finance_df.where(week.has_day("date_sales")), rates
                )
            }
        )

    week_window = Window.partitionBy("org", "sku").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    return table.read(version).withColumn(
        "previous_net_revenue",
        when(is_consecutive_week, lag("net_revenue").over(week_window)),
    )
