"""Profit and loss (P&L): revenue less tax, expenses, advertising and cost of goods sold (COGS)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from tallyworks.functions.aggregates import MONEY, REAL, UNITS, total, sum_typed_columns
from tallyworks.functions.text import look_up, strip_size_suffix
from tallyworks.operators.joins import join_null_safe
from tallyworks.plans.marketplace.settings import (
    OZ_TAX,
    PACKAGING_COST,
    WB_TAX,
    TaxRates,
)

PNL_LINE_TYPES = {
    "own_price_revenue": MONEY,
    "net_revenue": MONEY,
    "net_units": UNITS,
    "tax": REAL,
    "expenses": REAL,
    "ads": REAL,
}
# SQL expression for each P&L line over the marketplace's report columns. The discount is an expense on WB only.
WB_LINE_FORMULAS = {
    "own_price_revenue": "sales_spp - return_spp + discount",
    "net_revenue": "sales_spp - return_spp",
    "net_units": "sales_with_return",
    "expenses": "discount + commission + log_to_seller + log_inbound + log_sales + storage + acceptance + penalty",
    "ads": "internal_ads",
}
OZ_LINE_FORMULAS = {
    "own_price_revenue": "revenue_op",
    "net_revenue": "revenue_spp",
    "net_units": "sales_with_return",
    "expenses": "commission + storage + other_services + log_to_seller + log_inbound + log_sales",
    "ads": "internal_ads + reviews + promotion",
}
CONTRIBUTION_FORMULA = "own_price_revenue - tax - expenses - ads"


def compute_tax(revenue: Column, rates: TaxRates) -> Column:
    """Compute tax at the rate for the row's ``org``. Negative revenue gives negative tax."""
    return revenue.cast(REAL) * (
        look_up(col("org"), rates.by_org, rates.default) + rates.surcharge
    )


def wb_pnl(
    report_df: DataFrame,
    rates: TaxRates = WB_TAX,
    labels: tuple[str, ...] = ("org", "sku", "article"),
) -> DataFrame:
    """Compute the P&L lines for each row of a WB report."""
    return _compute_pnl_lines(report_df, labels, WB_LINE_FORMULAS, rates)


def oz_pnl(
    report_df: DataFrame,
    rates: TaxRates = OZ_TAX,
    labels: tuple[str, ...] = ("org", "article"),
) -> DataFrame:
    """Compute the P&L lines for each row of an OZ report."""
    return _compute_pnl_lines(report_df, labels, OZ_LINE_FORMULAS, rates)


def pnl_by_manager(wb_report_df: DataFrame, rates: TaxRates = WB_TAX) -> DataFrame:
    """Aggregate the WB P&L by manager and subcategory, and add the contribution before COGS."""
    return (
        wb_pnl(wb_report_df, rates, ("manager", "subcategory", "sku"))
        .groupBy("manager", "subcategory")
        .agg(
            count_distinct("sku").alias("sku_count"), *sum_typed_columns(PNL_LINE_TYPES)
        )
        .withColumn("contribution", expr(CONTRIBUTION_FORMULA))
    )


def unit_costs(
    sheets_df: DataFrame,
    packaging_cost: float = PACKAGING_COST,
    keys: tuple[str, ...] = ("manager", "article"),
) -> DataFrame:
    """Compute the average OZ unit cost, split into purchase price and packaging (including labelling)."""
    entry_count = count("*")
    return (
        sheets_df.where(col("sheet") == "oz_costs")
        .groupBy(*keys)
        .agg(
            entry_count.alias("entry_count"),
            (total("amount", REAL) / entry_count - packaging_cost).alias(
                "purchase_price"
            ),
            (total("labelling_fee", REAL) / entry_count + packaging_cost).alias(
                "package_full"
            ),
        )
    )


def article_margin(
    pnl_df: DataFrame, facts_df: DataFrame, sheets_df: DataFrame
) -> DataFrame:
    """Compute the margin after COGS for each row of an OZ P&L.

    Costs are recorded per size, so they are joined to the size-level ``facts_df``. Units of sizes with
    no cost are reported in ``uncosted_units`` rather than given an imputed cost.
    """
    unit_costs_df = unit_costs(sheets_df, keys=("article",)).selectExpr(
        "article", "purchase_price + package_full as unit_cost"
    )
    cogs_df = (
        facts_df.join(unit_costs_df, "article", "left")
        .groupBy("org", strip_size_suffix("article").alias("article"))
        .agg(
            total("sales_with_return * unit_cost", REAL).alias("goods_cost"),
            total("if(unit_cost is null, sales_with_return, 0)", UNITS).alias(
                "uncosted_units"
            ),
        )
    )
    contribution_df = pnl_df.selectExpr(
        "org", "article", f"{CONTRIBUTION_FORMULA} as contribution"
    )
    return join_null_safe(contribution_df, cogs_df, ["org", "article"]).withColumn(
        "margin", expr("contribution - goods_cost")
    )


def sku_margin(pnl_df: DataFrame, cost_sheet_df: DataFrame) -> DataFrame:
    """Compute the margin after COGS for each row of a WB P&L.

    A SKU's unit cost is the average of all its cost entries, treating null prices as 0. Units of SKUs
    with no cost entries are reported in ``uncosted_units`` rather than given an imputed cost.
    """
    total_cost = total("coalesce(purchase_price, 0) + coalesce(package_full, 0)", REAL)
    unit_costs_df = cost_sheet_df.groupBy("sku").agg(
        (total_cost / count("*")).alias("unit_cost")
    )
    contribution_df = pnl_df.join(unit_costs_df, "sku", "left").selectExpr(
        *("org", "sku", "article", "net_units", "unit_cost"),
        f"{CONTRIBUTION_FORMULA} as contribution",
        "coalesce(net_units * unit_cost, 0) as goods_cost",
        "if(unit_cost is null, net_units, 0) as uncosted_units",
    )
    return contribution_df.withColumn("margin", expr("contribution - goods_cost"))


def _compute_pnl_lines(
    report_df: DataFrame,
    labels: tuple[str, ...],
    formulas: dict[str, str],
    rates: TaxRates,
) -> DataFrame:
    pnl_columns = {name: expr(formula) for name, formula in formulas.items()}
    pnl_columns["tax"] = compute_tax(pnl_columns["net_revenue"], rates)
    return report_df.select(
        *labels,
        *(
            pnl_columns[name].cast(data_type).alias(name)
            for name, data_type in PNL_LINE_TYPES.items()
        ),
    )
