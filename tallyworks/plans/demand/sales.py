"""Daily product sales transformations: derived measures, expected seasonal demand, book stock and demand series."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    least,
    lit,
    month,
    weekofyear,
    when,
)

from tallyworks.functions.numbers import ratio
from tallyworks.operators.prepare import nan_to_null
from tallyworks.operators.series import floored_balance
from tallyworks.plans.demand.settings import HORIZON, MEAN_WINDOW

# Commission rate before the marketplace's own discount is deducted.
LIST_COMMISSION = 0.25
# Baseline daily orders per product, before seasonal effects.
BASE_ORDERS = 2


def net_units() -> Column:
    return col("sales_count") - col("return_count")


def build_sales_features(sales: DataFrame) -> DataFrame:
    """Compute net units, revenue at both prices, commission and ISO week for each row.

    ``price_spp`` is the price times the discount rate, so it is the discount amount, not the discounted price.
    """
    price = col("price")
    price_spp = col("price") * col("spp")
    units_sold = col("sales_count")
    units_returned = col("return_count")
    return nan_to_null(sales).select(
        "sku",
        "sale_date",
        net_units().alias("net_units"),
        price_spp.alias("price_spp"),
        (price * units_sold).alias("sales_amount"),
        (price * units_returned).alias("return_amount"),
        (price * net_units()).alias("revenue"),
        (price_spp * units_sold).alias("sales_spp"),
        (price_spp * units_returned).alias("return_spp"),
        (price_spp * net_units()).alias("revenue_spp"),
        (LIST_COMMISSION - col("spp")).alias("real_commission"),
        weekofyear("sale_date").alias("iso_week"),
    )


def monthly_profile(sales: DataFrame) -> DataFrame:
    """Compute a seasonal ``factor`` per subcategory and ``month``: mean orders divided by the all-year mean."""
    monthly_totals = sales.groupBy(
        "subcategory", month("sale_date").alias("month")
    ).agg(F.sum("order_count").alias("orders"), count("order_count").alias("days"))
    subcategory_window = Window.partitionBy("subcategory")
    overall_mean = ratio(
        F.sum("orders").over(subcategory_window), F.sum("days").over(subcategory_window)
    )
    return monthly_totals.select(
        "subcategory",
        "month",
        ratio(ratio(col("orders"), col("days")), overall_mean).alias("factor"),
    )


def expected_orders(
    sales: DataFrame, profile: DataFrame, base_orders: float = BASE_ORDERS
) -> DataFrame:
    """Compute expected orders from a (subcategory, month, factor) profile. Unmatched rows get null."""
    return (
        sales.withColumn("month", month("sale_date"))
        .join(profile, ["subcategory", "month"], "left")
        .select(
            "sku",
            "sale_date",
            "subcategory",
            "factor",
            (col("factor") * base_orders).alias("expected_orders"),
        )
    )


def book_stock(sales: DataFrame) -> DataFrame:
    """Compute each product's running stock balance from its opening stock, orders, sales and returns."""
    delta = "coalesce(order_count, 0) - coalesce(sales_count, 0) + coalesce(return_count, 0) as delta"
    movements = sales.selectExpr("sku", "sale_date as ds", "stock", delta)
    balances = floored_balance(movements, ["sku"], opening=coalesce("stock", lit(0)))
    return balances.selectExpr("sku", "ds as sale_date", "delta", "balance")


def stock_cover(
    sales: DataFrame,
    as_of: date,
    horizon: int = HORIZON,
    lookback_days: int = MEAN_WINDOW,
) -> DataFrame:
    """Compute days of cover and unit shortfall at recent demand for products with a stock count on ``as_of``."""
    age_days = datediff(lit(as_of), "sale_date")
    products = (
        sales.where(col("sale_date") <= as_of)
        .groupBy("sku")
        .agg(
            F.max(when(age_days == 0, col("stock"))).alias("closing_stock"),
            coalesce(F.sum(when(age_days < lookback_days, net_units())), lit(0)).alias(
                "demand"
            ),
            least(F.max(age_days) + 1, lit(lookback_days)).alias("days"),
        )
    )
    forecast = col("demand") / col("days")
    # Use integer ceiling division: a floating-point product just above an integer would add an extra unit.
    shortfall = expr(
        f"(greatest({horizon} * demand - closing_stock * days, 0) + days - 1) div days"
    )
    return products.dropna(subset="closing_stock").select(
        "sku",
        "closing_stock",
        forecast.alias("daily_forecast"),
        when(forecast > 0, col("closing_stock") / forecast).alias("cover_days"),
        shortfall.alias("shortfall"),
    )


def aggregate_daily_by_product(sales: DataFrame) -> DataFrame:
    """Return each product's daily net units without filling gaps. A null sales or return count yields 0."""
    return sales.select(
        "sku", col("sale_date").alias("ds"), coalesce(net_units(), lit(0)).alias("y")
    )


def aggregate_daily_by_group(sales: DataFrame, key: str) -> DataFrame:
    """Sum net units and count products per day and non-null value of ``key``."""
    return (
        sales.dropna(subset=key)
        .groupBy(key, col("sale_date").alias("ds"))
        .agg(
            coalesce(F.sum(net_units()), lit(0)).alias("y"),
            count("*").alias("product_count"),
        )
    )
