"""The WB unit-economics report: one row per organisation and SKU."""

import logging
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from tallyworks.functions.aggregates import MONEY, REAL, UNITS
from tallyworks.operators.joins import enrich_from_lookup
from tallyworks.operators.prepare import conform_to_schema, fill_zero
from tallyworks.period import Period
from tallyworks.plans.marketplace.advertising import wb_spend
from tallyworks.plans.marketplace.catalog import get_complete_cards, get_latest_cards
from tallyworks.plans.marketplace.report import Report
from tallyworks.plans.marketplace.settings import (
    ACTUAL_ACCEPTANCE_DAYS,
    FEE_PERIOD,
    NO_MANAGER,
    UNATTRIBUTED_SKU,
)
from tallyworks.plans.marketplace.wb_charges import (
    STOCK_CHARGES,
    sum_acceptance_fees,
    compute_daily_rates,
    with_allocated_charges,
)
from tallyworks.plans.marketplace.wb_finance import (
    aggregate_finance,
    allocate_penalties,
)
from tallyworks.plans.marketplace.wb_stock import (
    compute_daily_stock,
    compute_stock_levels,
)
from tallyworks.runtime import materialize
from tallyworks.sources.tables import read_table

log = logging.getLogger(__name__)

PRICES = ("purchase_price", "package_full", "rrp", "mrp")
LABELS = {
    "mp": "string",
    "org": "string",
    "sku": "bigint",
    **dict.fromkeys(("article", "subject", "subcategory", "manager"), "string"),
}
MEASURES = {
    **dict.fromkeys(
        ("orders", "sales_count", "return_count", "sales_with_return"), UNITS
    ),
    **dict.fromkeys(
        (
            "sales_spp",
            "return_spp",
            "revenue_spp",
            "revenue_op",
            "discount",
            "commission",
        ),
        MONEY,
    ),
    **dict.fromkeys(
        ("log_to_seller", "log_sales", "internal_ads", "outside_ads"), MONEY
    ),
    **dict.fromkeys(("purchase_price", "package_full", "cost", "rrp", "mrp"), MONEY),
    **dict.fromkeys(
        (
            "log_inbound",
            "penalty",
            "storage",
            "acceptance",
            "closing_stock",
            "avg_stock",
        ),
        REAL,
    ),
}
INBOUND_PARTS = {"log_to_wb": REAL, "transit": REAL}


@dataclass(frozen=True)
class WbSources:
    """Raw inputs for the report. Unit prices default to 0 if ``costs``, a per-SKU price list, is not provided.

    ``fee_period`` is the period for which the acceptance fees in ``pages`` were requested.
    """

    TABLES: ClassVar = (
        "wb_finance",
        "wb_stock",
        "wb_weekly",
        "wb_ad_stats",
        "sheet_rows",
        "api_pages",
    )

    finance: DataFrame
    stock: DataFrame
    weekly: DataFrame
    ad_stats: DataFrame
    sheets: DataFrame
    pages: DataFrame
    costs: DataFrame | None = None
    fee_period: Period = FEE_PERIOD

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        fee_period: Period = FEE_PERIOD,
        with_costs: bool = False,
        span: Period | None = None,
    ) -> "WbSources":
        """Read the source tables for reports within ``span``, or for any period if it is None."""
        costs = read_table(spark, data_dir, "wb_cost_sheet") if with_costs else None
        return cls(
            *(read_table(spark, data_dir, name, span) for name in cls.TABLES),
            costs,
            fee_period
        )

    def groundwork(self, span: Period) -> "Groundwork":
        cards = get_latest_cards(get_complete_cards(self.pages)).select(
            [name for name in LABELS if name != "mp"]
        )
        return Groundwork(compute_daily_stock(self.stock, span), cards)


class Groundwork(NamedTuple):
    """Intermediate DataFrames shared by all reports within a span: daily stock and the latest product cards."""

    stock_days: DataFrame
    cards: DataFrame


def build_wb_report(
    sources: WbSources, period: Period, groundwork: Groundwork | None = None
) -> Report:
    """Compute revenue, fees, allocated charges, advertising and stock for every product active in the period.

    Each source is aggregated to SKU level before joining. Stock, charges and advertising are only available
    per SKU, so they are repeated on both rows when two organisations sell the same SKU.
    """
    rollup = aggregate_finance(sources.finance, period)
    measure_types = MEASURES | INBOUND_PARTS
    finance = materialize(
        rollup.select(
            "org", "sku", *(name for name in rollup.columns if name in measure_types)
        )
    )
    ad_spend = wb_spend(sources.ad_stats, sources.sheets, period)
    daily_stock, cards = groundwork or sources.groundwork(period)
    facts = enrich_from_lookup(
        _get_active_products(
            sources, period, allocate_penalties(finance), daily_stock, ad_spend
        ),
        cards,
        "sku",
    )
    if sources.costs is not None:
        facts = enrich_from_lookup(
            facts,
            sources.costs.groupBy("sku").agg(
                *(avg(name).alias(name) for name in PRICES)
            ),
            "sku",
        )

    rows = fill_zero(
        conform_to_schema(facts, LABELS | measure_types), measure_types
    ).withColumns(
        {
            "mp": lit("WB"),
            "manager": coalesce("manager", lit(NO_MANAGER)),
            "cost": (col("purchase_price") + col("package_full")).cast(MONEY),
            "log_inbound": col("log_to_wb") + col("transit"),
        }
    )
    measure_sources = {"revenue_spp": finance, "internal_ads": ad_spend}
    return Report(
        "WB",
        period,
        rows.drop(*INBOUND_PARTS),
        measure_sources,
        revenue="revenue_spp",
        checked_places=0,
    )


def _get_active_products(
    sources: WbSources,
    period: Period,
    settlements: DataFrame,
    daily_stock: DataFrame,
    ad_spend: DataFrame,
) -> DataFrame:
    """Return products with settlements, stock or on-platform ads, excluding those with only off-platform spend."""
    stock_with_charges = with_allocated_charges(
        daily_stock.where(period.has_day("stock_date")),
        compute_daily_rates(sources.weekly, period),
    )
    stock = compute_stock_levels(stock_with_charges, period, STOCK_CHARGES)
    if period.days <= ACTUAL_ACCEPTANCE_DAYS:
        if period != sources.fee_period:
            log.warning(
                "The WB report for %s takes the acceptance fees of %s",
                period,
                sources.fee_period,
            )
        stock = stock.drop("acceptance")
        settlements = settlements.join(
            sum_acceptance_fees(sources.pages), ["org", "sku"], "left"
        )
    is_active = (
        col("revenue_spp").isNotNull()
        | col("observed_days").isNotNull()
        | col("internal_ads").isNotNull()
    )
    products = settlements.join(stock.join(ad_spend, "sku", "full"), "sku", "full")
    return products.where(is_active & (col("sku") != UNATTRIBUTED_SKU))
