"""WB stock: daily snapshots from raw captures, and stock levels over a period.

Captures are pre-aggregated by SKU and minute before any window function runs. This bounds the size
of each window partition, regardless of how many barcodes or repeated captures a SKU has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    max_by,
    to_date,
    when,
)

from tallyworks.functions.aggregates import REAL, UNITS, sum_measures
from tallyworks.functions.dates import minute_of_day, week_start
from tallyworks.functions.numbers import ratio
from tallyworks.functions.text import look_up
from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.prepare import exclude_values
from tallyworks.operators.snapshots import (
    interpolate_days,
    latest_snapshot,
    with_level_days,
)
from tallyworks.period import Period
from tallyworks.plans.marketplace.settings import (
    EXCLUDED_WAREHOUSE,
    ORGANISATIONS,
    OUTBOUND_WEIGHT,
    SNAPSHOT_MINUTES,
)

QUANTITIES = ("quantity", "quantity_full", "in_way_from_client", "in_way_to_client")
# 2^14 registers estimate a distinct count with a standard error under 1%.
HLL_LG_CONFIG_K = 14


def get_latest_snapshots(minute_totals: DataFrame) -> DataFrame:
    """Return the per-minute rows in each SKU's latest snapshot of each day."""
    return latest_snapshot(
        minute_totals, ["sku", "stock_date"], "minute", SNAPSHOT_MINUTES
    )


def get_warehouse_stock(
    captures: DataFrame, period: Period, outbound_weight: float = OUTBOUND_WEIGHT
) -> DataFrame:
    """Aggregate each day's latest snapshot by SKU, subject, organisation and warehouse."""
    group_cols = ["subject", "org", "warehouse_name"]
    labelled = captures.where(period.has_moment("created_at")).withColumn(
        "org", _org_label()
    )
    snapshots = _drop_excluded_warehouses(
        get_latest_snapshots(_sum_by_minute(labelled, group_cols, QUANTITIES))
    )
    weighted = (
        col("quantity")
        + col("in_way_from_client")
        + col("in_way_to_client") * float(outbound_weight)
    )
    return (
        snapshots.groupBy("stock_date", "sku", *group_cols)
        .agg(*sum_measures(QUANTITIES, UNITS))
        .withColumn("weighted_stock", weighted)
    )


def get_shelf_stock(captures: DataFrame, period: Period) -> DataFrame:
    """Sum ``quantity`` across non-excluded warehouses in each SKU's latest snapshot of each day."""
    flagged = captures.withColumn(
        "counted", col("warehouse_name") != EXCLUDED_WAREHOUSE
    )
    minute_totals = _sum_by_minute(
        flagged.where(period.has_moment("created_at")), ["counted"], ["quantity"]
    )
    snapshots = get_latest_snapshots(minute_totals.repartition("sku")).where("counted")
    return snapshots.groupBy("sku", "stock_date").agg(
        *sum_measures(["quantity"], UNITS)
    )


def sum_on_hand_by_minute(captures: DataFrame) -> DataFrame:
    """Sum shelf stock and in-transit returns by SKU, minute and ``organization_id``.

    Captures from unlisted organisations and excluded warehouses are kept with a null id. They do not
    count towards stock, but are needed to determine the latest snapshot time.
    """
    is_included = (col("warehouse_name") != EXCLUDED_WAREHOUSE) & col(
        "organization_id"
    ).isin(*ORGANISATIONS)
    return _sum_by_minute(
        captures.withColumn(
            "organization_id", when(is_included, col("organization_id"))
        ),
        ["organization_id"],
        {"on_hand": "coalesce(quantity, 0) + coalesce(in_way_from_client, 0)"},
    )


def sum_on_hand_by_day(snapshots: DataFrame) -> DataFrame:
    """Sum the output of ``get_latest_snapshots`` by day, SKU and organisation, ignoring null organisation ids."""
    return (
        snapshots.where(col("organization_id").isNotNull())
        .groupBy("stock_date", "sku", "organization_id")
        .agg(F.sum("on_hand").alias("on_hand"))
        .select("stock_date", "sku", _org_label().alias("org"), "on_hand")
    )


def compute_daily_stock(captures: DataFrame, period: Period) -> DataFrame:
    """Compute stock on hand per day, SKU and organisation."""
    minute_totals = sum_on_hand_by_minute(
        captures.where(period.has_moment("created_at"))
    )
    # Each SKU now has at most six rows per minute. Shuffle once so all later per-SKU steps reuse the partitioning.
    return sum_on_hand_by_day(get_latest_snapshots(minute_totals.repartition("sku")))


def with_stock_shares(daily: DataFrame) -> DataFrame:
    """Add each row's share of its organisation's daily stock and of total daily stock."""
    day_totals = (
        daily.groupBy("stock_date", "org")
        .agg(F.sum("on_hand").alias("org_total"))
        .withColumn(
            "day_total", F.sum("org_total").over(Window.partitionBy("stock_date"))
        )
    )
    # Safe to broadcast: at most one row per day of the period and known organisation.
    return join_null_safe(
        daily, broadcast(day_totals), ["stock_date", "org"], "left"
    ).select(
        *daily.columns,
        ratio(col("on_hand"), col("org_total")).alias("org_share"),
        ratio(col("on_hand"), col("day_total")).alias("day_share"),
    )


def build_stock_calendar(daily: DataFrame, period: Period) -> DataFrame:
    """Return one row per SKU and day of the period, interpolating missing days."""
    return interpolate_days(
        _sum_across_organisations(daily), ["sku"], "stock_date", "stock", period
    )


def compute_stock_levels(
    daily: DataFrame, period: Period, amount_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute closing and average stock per SKU, matching the stock calendar. Sum ``amount_cols`` in the same pass."""
    days = with_level_days(
        _sum_across_organisations(daily, amount_cols),
        ["sku"],
        "stock_date",
        "stock",
        period,
    )
    return days.groupBy("sku").agg(
        count("*").alias("observed_days"),
        max_by("stock", "stock_date").cast(REAL).alias("closing_stock"),
        (F.sum("level_days") / period.days).alias("avg_stock"),
        *sum_measures(amount_cols, REAL),
    )


def estimate_active_assortment(captures: DataFrame) -> DataFrame:
    """Estimate distinct in-stock SKU and barcode counts per week and warehouse using mergeable HyperLogLog sketches."""
    in_stock = _drop_excluded_warehouses(captures.where(col("quantity") > 0))
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(name, HLL_LG_CONFIG_K)).alias(
            f"{name}_estimate"
        )
        for name in ("sku", "barcode")
    ]
    return in_stock.groupBy(
        week_start(to_date("created_at")).alias("week_start"), "warehouse_name"
    ).agg(count("*").alias("capture_count"), *estimates)


def _sum_by_minute(
    captures: DataFrame, by: Sequence[str], measures: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    time_cols = [
        to_date("created_at").alias("stock_date"),
        minute_of_day("created_at").alias("minute"),
    ]
    return captures.groupBy("sku", *time_cols, *by).agg(*sum_measures(measures, UNITS))


def _sum_across_organisations(
    daily: DataFrame, amount_cols: Sequence[str] = ()
) -> DataFrame:
    return daily.groupBy("sku", "stock_date").agg(
        F.sum("on_hand").alias("stock"), *sum_measures(amount_cols, REAL)
    )


def _drop_excluded_warehouses(df: DataFrame) -> DataFrame:
    return exclude_values(df, "warehouse_name", [EXCLUDED_WAREHOUSE], keep_null=False)


def _org_label() -> Column:
    return look_up(col("organization_id"), ORGANISATIONS)
