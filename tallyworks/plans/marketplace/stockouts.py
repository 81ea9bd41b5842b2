"""Detect stockout intervals per WB SKU and estimate the resulting lost sales.

Stock records are pre-aggregated by minute and settlements by day, so each window partition holds only one SKU's
minutes, days or intervals, regardless of its raw row count. No date spine is generated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tallyworks.functions.aggregates import MONEY, UNITS, sum_typed_columns
from tallyworks.functions.numbers import ratio
from tallyworks.operators.prepare import union_by_name
from tallyworks.operators.snapshots import compute_state_intervals
from tallyworks.period import Period
from tallyworks.plans.marketplace.wb_stock import get_shelf_stock

SALES_MEASURES = {"sales_count": UNITS, "sales_spp": MONEY}


def estimate_stockout_losses(
    snapshots: DataFrame, finance: DataFrame, period: Period
) -> DataFrame:
    """Return one row per SKU and contiguous stockout interval, with units sold and estimated lost sales.

    A SKU is tracked from its first snapshot in the period, and days without a snapshot are forward-filled. The
    loss is average sales per in-stock day times the stockout days, minus actual sales during the stockout,
    floored at 0. A SKU that was never in stock has no estimate.
    """
    stock_status = get_shelf_stock(snapshots, period).selectExpr(
        "sku", "stock_date as day", "quantity <= 0 as is_out"
    )
    sales = finance.where(period.has_day("date_sales")).groupBy(
        "sku", col("date_sales").alias("day")
    )
    intervals = compute_state_intervals(
        union_by_name([stock_status, sales.agg(*sum_typed_columns(SALES_MEASURES))]),
        ["sku"],
        "day",
        "is_out",
        period.end,
        SALES_MEASURES,
    )

    def sum_while_in_stock(col_name: str) -> Column:
        return F.sum(when(~col("is_out"), col(col_name))).over(
            Window.partitionBy("sku")
        )

    def estimate_loss(measure: str) -> Column:
        # Scaling by in-stock days keeps the shortfall exact, so a zero loss is exactly 0 with no rounding error.
        in_stock_days = sum_while_in_stock("days").cast("int")
        scaled_shortfall = (
            col("days") * sum_while_in_stock(measure).cast(SALES_MEASURES[measure])
            - col(measure) * in_stock_days
        )
        return ratio(greatest(scaled_shortfall, lit(0)), in_stock_days)

    estimates = intervals.select(
        *("sku", "start_date", "end_date", "is_out"),
        col("days").alias("out_days"),
        (col("end_date") == period.end).alias("ongoing"),
        col("sales_count").alias("sold_units"),
        ratio(sum_while_in_stock("sales_count"), sum_while_in_stock("days")).alias(
            "daily_units"
        ),
        estimate_loss("sales_count").alias("lost_units"),
        estimate_loss("sales_spp").alias("lost_sales"),
    )
    return estimates.where("is_out").drop("is_out")
