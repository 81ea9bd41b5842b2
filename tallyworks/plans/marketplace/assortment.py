"""ABC/XYZ analysis: classify products by revenue share (ABC) and weekly demand variability (XYZ)."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, sqrt, when

from tallyworks.functions.aggregates import MONEY, REAL, UNITS, total
from tallyworks.functions.dates import week_start
from tallyworks.functions.numbers import ratio
from tallyworks.functions.text import strip_size_suffix
from tallyworks.operators.ordering import with_running_totals
from tallyworks.period import Period
from tallyworks.plans.marketplace.oz_ledger import REVENUE_MEASURES, ledger_totals
from tallyworks.plans.marketplace.settings import PLACEHOLDER_ARTICLE, UNATTRIBUTED_SKU
from tallyworks.plans.marketplace.wb_finance import DERIVED_AMOUNTS, DERIVED_COUNTS
from tallyworks.runtime import prepare_for_skew_join, materialize

# Round to this many decimals before comparing with a threshold, so floating-point error cannot change a class.
COMPARISON_DECIMALS = 9


@dataclass(frozen=True)
class ClassThresholds:
    """Exclusive upper bounds for classes A and B, and for classes X and Y."""

    abc: tuple[float, float]
    xyz: tuple[float, float]


CLASS_THRESHOLDS = ClassThresholds(abc=(0.8, 0.95), xyz=(0.5, 1.0))


def aggregate_weekly_by_product(
    finance: DataFrame, ledger: DataFrame, period: Period
) -> DataFrame:
    """Sum revenue and net units per ``mp``, ``product`` and ``week``: WB by SKU and OZ by colour-level article."""
    wb_weekly = (
        finance.where(period.has_day("date_sales") & (col("sku") != UNATTRIBUTED_SKU))
        .groupBy("sku", week_start("date_sales").alias("week"))
        .agg(
            total(DERIVED_AMOUNTS["revenue_spp"], MONEY).alias("revenue_spp"),
            total(DERIVED_COUNTS["sales_with_return"], UNITS).alias(
                "sales_with_return"
            ),
        )
        .withColumns({"mp": lit("WB"), "product": col("sku").cast("string")})
    )
    keyed_ledger = ledger.withColumns(
        {"product": strip_size_suffix("article"), "week": week_start("accrual_date")}
    )
    measures = {
        name: REVENUE_MEASURES[name] for name in ("revenue_spp", "sales_with_return")
    }
    oz_weekly = ledger_totals(
        keyed_ledger.where(col("product") != PLACEHOLDER_ARTICLE),
        period,
        measures,
        ("product", "week"),
    )
    return wb_weekly.drop("sku").unionByName(oz_weekly.withColumn("mp", lit("OZ")))


def classify_assortment(
    weekly_sales: DataFrame,
    period: Period,
    thresholds: ClassThresholds = CLASS_THRESHOLDS,
) -> DataFrame:
    """Return the ABC and XYZ classes and their metrics for each product from ``aggregate_weekly_by_product``.

    ``ahead_share`` is the share of the marketplace's positive revenue from products with strictly higher revenue, so
    ties get the same class; it is null unless the product's revenue is positive. ``weekly_cv`` is the coefficient of
    variation of net units across all full weeks of the period; it is null unless the mean is positive. A null
    metric maps to the last class (C or Z).
    """
    first_monday = period.start + timedelta(-period.start.weekday() % 7)
    n_full_weeks = max(((period.end - first_monday).days + 1) // 7, 0)
    is_full_week = col("week").between(first_monday, period.end - timedelta(6))
    # Integer arithmetic keeps the variance exact, and missing weeks contribute zero to both sums.
    units = when(is_full_week, col("sales_with_return").cast("decimal(19,0)"))
    scaled_stddev = sqrt(
        (n_full_weeks * F.sum(units * units) - F.sum(units) * F.sum(units)).cast(REAL)
    )
    products = materialize(
        weekly_sales.groupBy("mp", "product").agg(
            total("revenue_spp", MONEY).alias("revenue_spp"),
            when(F.sum(units) > 0, ratio(scaled_stddev, F.sum(units))).alias(
                "weekly_cv"
            ),
        )
    )
    return products.join(
        _preceding_revenue_shares(products), ["mp", "revenue_spp"], "left"
    ).select(
        *("mp", "product", "revenue_spp", "ahead_share"),
        _assign_class("ahead_share", thresholds.abc, "ABC").alias("abc_class"),
        "weekly_cv",
        _assign_class("weekly_cv", thresholds.xyz, "XYZ").alias("xyz_class"),
    )


def _preceding_revenue_shares(products: DataFrame) -> DataFrame:
    """Compute ``ahead_share`` per distinct positive revenue, using partitioned sums to avoid a single large window."""
    positive_revenue = products.where(col("revenue_spp") > 0)
    revenue_levels = positive_revenue.groupBy("mp", "revenue_spp").agg(
        total("revenue_spp", MONEY).alias("earned")
    )
    running_totals = with_running_totals(
        revenue_levels, ["mp"], [desc("revenue_spp")], so_far=col("earned")
    )
    # Safe to broadcast: one row per marketplace.
    mp_totals = broadcast(
        positive_revenue.groupBy("mp").agg(F.sum("revenue_spp").alias("overall"))
    )
    preceding_revenue = col("so_far").cast(MONEY) - col("earned")
    shares = running_totals.join(mp_totals, "mp").select(
        "mp",
        "revenue_spp",
        ratio(preceding_revenue, col("overall")).alias("ahead_share"),
    )
    return prepare_for_skew_join(shares)


def _assign_class(
    metric_col: str, thresholds: tuple[float, float], labels: str
) -> Column:
    rounded = F.round(metric_col, COMPARISON_DECIMALS)
    return (
        when(rounded < thresholds[0], labels[0])
        .when(rounded < thresholds[1], labels[1])
        .otherwise(labels[2])
    )
