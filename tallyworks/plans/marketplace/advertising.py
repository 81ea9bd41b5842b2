"""Advertising spend on WB, OZ and off-platform channels."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyworks.functions.aggregates import MONEY, UNITS, sum_measures
from tallyworks.functions.dates import parse_date, week_start
from tallyworks.functions.text import look_up
from tallyworks.operators.prepare import union_by_name
from tallyworks.period import Period
from tallyworks.plans.marketplace.settings import (
    OFF_PLATFORM_LAG_DAYS,
    ORGANISATIONS,
    UNKNOWN_CAMPAIGN_OWNER,
)
from tallyworks.runtime import prepare_for_skew_join

OFF_PLATFORM_SHEETS = ("external_ads", "blogger_ads", "giveaways")
ENGAGEMENT_COLUMNS = ("click_count", "view_count")


def campaign_owners(campaigns: DataFrame) -> DataFrame:
    """Deduplicate to one ``owner`` per campaign so that joins do not double-count spend."""
    return prepare_for_skew_join(
        campaigns.groupBy("external_id").agg(F.min("organization_id").alias("owner"))
    )


def daily_campaign_stats(
    stats: DataFrame, owners: DataFrame, start_date: date
) -> DataFrame:
    """Aggregate WB spend, clicks and views per day, campaign and SKU, with the campaign's organisation."""
    return _campaign_totals(
        stats.where(col("stat_date") >= start_date), owners, "stat_date"
    )


def weekly_spend(stats: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate WB spend, clicks and views per week, organisation and SKU."""
    campaign_totals = _campaign_totals(
        stats.withColumn("week_start", week_start("stat_date")), owners, "week_start"
    )
    return campaign_totals.groupBy("week_start", "org", "sku").agg(
        *sum_measures(["spend"], MONEY), *sum_measures(ENGAGEMENT_COLUMNS, UNITS)
    )


def off_platform_entries(sheets: DataFrame) -> DataFrame:
    """Return manually entered expenses for WB products; ``entry_date`` is null if it cannot be parsed."""
    return sheets.where(col("sheet").isin(*OFF_PLATFORM_SHEETS)).select(
        "sheet",
        col("wb_sku").alias("sku"),
        parse_date(col("date_text")).alias("entry_date"),
        "amount",
    )


def is_effective_in(period: Period, lag_days: int = OFF_PLATFORM_LAG_DAYS) -> Column:
    """Return whether an off-platform entry's date plus ``lag_days`` falls within the period."""
    return period.shifted(-lag_days).has_day("entry_date")


def wb_spend(
    stats: DataFrame,
    sheets: DataFrame,
    period: Period,
    lag_days: int = OFF_PLATFORM_LAG_DAYS,
) -> DataFrame:
    """Aggregate spend per WB SKU and channel. ``internal_ads`` is null for SKUs advertised only off-platform."""
    on_platform = stats.where(period.has_day("stat_date")).selectExpr(
        "sku", "coalesce(stat_sum, 0) as stat_sum"
    )
    off_platform = off_platform_entries(sheets).where(is_effective_in(period, lag_days))
    channel_exprs = {
        sheet: f"if(sheet = '{sheet}', amount, null)" for sheet in OFF_PLATFORM_SHEETS
    }
    return (
        union_by_name([on_platform, off_platform])
        .where(col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.sum("stat_sum").cast(MONEY).alias("internal_ads"),
            *sum_measures({**channel_exprs, "outside_ads": "amount"}, MONEY),
        )
    )


def oz_spend(sheets: DataFrame, period: Period) -> DataFrame:
    """Aggregate on-platform spend per OZ SKU."""
    return (
        sheets.where((col("sheet") == "oz_ads") & col("oz_sku").isNotNull())
        .withColumn("entry_date", parse_date(col("date_text"), ["dd.MM.yyyy"]))
        .where(period.has_day("entry_date"))
        .groupBy(col("oz_sku").alias("sku"))
        .agg(
            count("*").alias("entry_count"),
            *sum_measures({"internal_ads": "amount"}, MONEY),
        )
    )


def _campaign_totals(stats: DataFrame, owners: DataFrame, date_col: str) -> DataFrame:
    totals = stats.groupBy(date_col, "external_id", "sku").agg(
        *sum_measures({"spend": "stat_sum"}, MONEY),
        *sum_measures(ENGAGEMENT_COLUMNS, UNITS),
    )
    org = look_up(col("owner"), ORGANISATIONS, UNKNOWN_CAMPAIGN_OWNER)
    return totals.join(owners, "external_id", "left").select(
        date_col, "external_id", "sku", org.alias("org"), "spend", *ENGAGEMENT_COLUMNS
    )
