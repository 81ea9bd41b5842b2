"""WB transit, acceptance and storage charges, and their allocation to products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from tallyworks.functions.aggregates import MONEY, REAL, total, sum_measures
from tallyworks.operators.joins import build_as_of_calendar
from tallyworks.period import Period
from tallyworks.plans.marketplace.settings import ORGANISATIONS
from tallyworks.plans.marketplace.wb_stock import with_stock_shares
from tallyworks.sources.pages import explode_page_entries

STOCK_CHARGES = ("transit", "acceptance", "storage")
MARKETING_CHARGES = ("ads", "promotion", "media")
DAYS_PER_REPORT = 7


def sum_charges_within_period(weekly_charges: DataFrame, period: Period) -> DataFrame:
    """Sum charges per organisation across the weekly reports that fall entirely within the period."""
    return (
        weekly_charges.where(period.encloses("start_date", "end_date"))
        .groupBy("org")
        .agg(
            count("*").alias("report_count"),
            *sum_measures(STOCK_CHARGES + MARKETING_CHARGES, MONEY)
        )
    )


def compute_daily_rates(
    weekly_charges: DataFrame, period: Period, tolerance: int | None = None
) -> DataFrame:
    """Compute rates per day and organisation as one seventh of the effective week's charges.

    The effective week is the latest to have started across all organisations, at most ``tolerance`` days earlier.
    An organisation without a report for that week has no rate; there is no fallback to an older report.
    """
    as_of_calendar = build_as_of_calendar(
        weekly_charges, "start_date", period, "rate_date", tolerance
    )
    rates = (
        weekly_charges.where(col("org").isNotNull())
        .groupBy("start_date", "org")
        .agg(
            *(
                (total(name, REAL) / DAYS_PER_REPORT).alias(name)
                for name in STOCK_CHARGES
            )
        )
    )
    # Safe to broadcast: one row per day of the period.
    return rates.join(broadcast(as_of_calendar), "start_date").select(
        "rate_date", "org", col("start_date").alias("report_start"), *STOCK_CHARGES
    )


def with_allocated_charges(daily_stock: DataFrame, rates: DataFrame) -> DataFrame:
    """Allocate each organisation's daily charges to its stock rows by stock share."""
    known_org_rates = rates.where(
        col("org").isin(*ORGANISATIONS.values())
    ).withColumnRenamed("rate_date", "stock_date")
    # Safe to broadcast: at most one row per day of the period and known organisation.
    stock_with_rates = with_stock_shares(daily_stock).join(
        broadcast(known_org_rates), ["stock_date", "org"], "left"
    )
    return stock_with_rates.withColumns(
        {name: col(name) * col("org_share") for name in STOCK_CHARGES}
    )


def allocate_costs_by_sku(daily_stock: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum allocated charges per SKU over the days on which it has a stock snapshot."""
    return (
        with_allocated_charges(daily_stock, rates)
        .groupBy("sku")
        .agg(*sum_measures(STOCK_CHARGES, REAL))
    )


def sum_acceptance_fees(pages: DataFrame) -> DataFrame:
    """Sum actual acceptance fees per organisation and SKU across all ingested fee reports."""
    return (
        explode_page_entries(pages, "acceptance")
        .where(col("entry.nmID").isNotNull())
        .groupBy("org", col("entry.nmID").alias("sku"))
        .agg(
            count("*").alias("entry_count"),
            total("entry.total", REAL).alias("acceptance"),
        )
    )
