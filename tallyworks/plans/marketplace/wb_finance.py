"""WB settlement lines: per-product aggregation, penalty allocation and revenue ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lit

from tallyworks.functions.aggregates import MONEY, UNITS, total, sum_measures
from tallyworks.functions.numbers import ratio
from tallyworks.operators.allocation import allocate_unattributed, with_group_aggregates
from tallyworks.operators.ordering import with_running_totals
from tallyworks.period import Period
from tallyworks.plans.marketplace.settings import UNATTRIBUTED_SKU

AMOUNTS = (
    "sales_spp",
    "return_spp",
    "sales_op",
    "return_op",
    "logistics_full",
    "log_to_wb",
    "log_to_seller",
    "penalty",
    "wb_compensations",
    "commission",
)
COUNTS = (
    "sales_count",
    "return_count",
    "log_to_wb_count",
    "log_to_seller_count",
    "log_to_client_sales",
    "log_to_client_cancel",
    "log_from_client_return",
    "log_from_client_cancel",
)
# Evaluated per row, so a row with a null operand does not contribute to that measure.
DERIVED_AMOUNTS = {
    "revenue_spp": "sales_spp - return_spp",
    "revenue_op": "sales_op - return_op",
    "log_sales": "logistics_full - log_to_wb - log_to_seller",
    "discount": "(sales_op - return_op) - (sales_spp - return_spp)",
}
DERIVED_COUNTS = {
    "sales_with_return": "sales_count - return_count",
    "orders": "log_to_client_sales + log_to_client_cancel",
}


def aggregate_finance(finance: DataFrame, period: Period) -> DataFrame:
    """Sum all measures per organisation and SKU, including the unattributed SKU."""
    return (
        finance.where(period.has_day("date_sales"))
        .groupBy("org", "sku")
        .agg(
            *sum_measures(AMOUNTS, MONEY),
            *sum_measures(DERIVED_AMOUNTS, MONEY),
            *sum_measures(COUNTS, UNITS),
            *sum_measures(DERIVED_COUNTS, UNITS),
        )
    )


def allocate_penalties(rollup: DataFrame) -> DataFrame:
    """Allocate unattributed penalties by revenue share and add them to each product's direct penalties."""
    return allocate_unattributed(
        rollup.withColumn("own_penalty", col("penalty")),
        amount="penalty",
        weight="revenue_spp",
        unattributed=col("sku") == UNATTRIBUTED_SKU,
        share="revenue_share",
    )


def compute_deductions(rollup: DataFrame) -> DataFrame:
    """Itemise WB's deductions from each product's own-price revenue and compute the net payout.

    Deductions are derived from the raw column sums, so a row with a null still contributes its other values. The
    discount is the difference between the two revenue measures, and sales logistics is total logistics minus the
    other two types. Compensations are paid to the seller, so they are negated when listed as deductions.
    """
    deduction_cols = (
        "discount",
        "commission",
        "log_to_wb",
        "log_to_seller",
        "log_sales",
        "penalty",
    )
    total_deductions_sql = " + ".join((*deduction_cols, "compensation"))
    return (
        rollup.withColumns(
            {
                name: expr(formula).cast(MONEY)
                for name, formula in DERIVED_AMOUNTS.items()
            }
        )
        .select(
            "org",
            "sku",
            "revenue_op",
            *deduction_cols,
            (-col("wb_compensations")).alias("compensation"),
        )
        .withColumn(
            "payout", expr(f"revenue_op - ({total_deductions_sql})").cast(MONEY)
        )
        .withColumn("payout_share", ratio(col("payout"), col("revenue_op")))
    )


def rank_skus_by_revenue(finance: DataFrame, period: Period) -> DataFrame:
    """Rank all SKUs by descending revenue, with individual and cumulative revenue shares."""
    revenue = (
        finance.where(period.has_day("date_sales") & (col("sku") != UNATTRIBUTED_SKU))
        .groupBy("sku")
        .agg(total(DERIVED_AMOUNTS["revenue_spp"], MONEY).alias("revenue_spp"))
    )
    sort_order = [desc("revenue_spp"), asc("sku")]
    ranked = with_running_totals(
        revenue, [], sort_order, revenue_rank=lit(1), so_far=col("revenue_spp")
    )
    return with_group_aggregates(ranked, overall=F.sum("revenue_spp")).select(
        "sku",
        "revenue_spp",
        "revenue_rank",
        ratio(col("revenue_spp"), col("overall")).alias("revenue_share"),
        ratio(col("so_far"), col("overall")).alias("cumulative_share"),
    )
