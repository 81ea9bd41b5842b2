"""Last-value and mean forecasts per product, updated as daily sales arrive in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    datediff,
    element_at,
    least,
    lit,
    sort_array,
)

from tallyworks.functions.arrays import array_sum
from tallyworks.operators.ordering import latest_per_key
from tallyworks.operators.series import collect_sorted_days
from tallyworks.plans.demand.sales import aggregate_daily_by_product
from tallyworks.plans.demand.settings import MEAN_WINDOW
from tallyworks.runtime import materialize
from tallyworks.sources.changelog import ChangeLog
from tallyworks.streaming.runner import process_available_files


def update_forecasts(
    sales: DataFrame, output_dir: str, window_days: int = MEAN_WINDOW
) -> DataFrame:
    """Update the forecasts and return one row per product. A day redelivered in a later batch is overwritten.

    The table also stores each product's first day and last ``window_days`` days, which is all the
    state that later updates need. Each batch writes rows only for the products it contains.
    """

    def build_forecasts(df: DataFrame) -> DataFrame:
        return _compute_forecasts(
            df.groupBy("sku").agg(collect_sorted_days().alias("days")), window_days
        )

    def get_latest_forecasts(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["sku"], ["batch_id"])

    daily_sales = aggregate_daily_by_product(sales)
    schema = (
        build_forecasts(daily_sales)
        .withColumn("batch_id", lit(0).cast("bigint"))
        .schema
    )
    table = ChangeLog(
        sales.sparkSession,
        output_dir,
        "sku_forecasts",
        schema,
        get_latest_forecasts,
        sorted_by="sku",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(build_forecasts(batch).selectExpr("sku", "days as new"))
        joined = incoming.join(
            table.look_up(incoming, "sku").selectExpr("sku", "days as old"),
            "sku",
            "left",
        )
        unchanged = F.filter("old", lambda day: ~array_contains("new.ds", day["ds"]))
        merged = joined.select(
            "sku", coalesce(sort_array(concat(unchanged, "new")), "new").alias("days")
        )
        table.append(
            _compute_forecasts(merged, window_days).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    return process_available_files(daily_sales, table, process_batch).drop(
        "days", "batch_id"
    )


def _compute_forecasts(products: DataFrame, window_days: int) -> DataFrame:
    first = element_at("days", 1)
    last = element_at("days", -1)
    series_days = datediff(last["ds"], first["ds"]) + 1

    def is_in_window(day: Column) -> Column:
        return datediff(last["ds"], day["ds"]) < window_days

    return products.select(
        "sku",
        last["ds"].alias("last_day"),
        series_days.cast("bigint").alias("series_days"),
        last["y"].cast("double").alias("last_forecast"),
        (
            array_sum(F.filter("days", is_in_window)["y"])
            / least(series_days, lit(window_days))
        ).alias("mean_forecast"),
        F.filter("days", lambda day, index: is_in_window(day) | (index == 0)).alias(
            "days"
        ),
    )
