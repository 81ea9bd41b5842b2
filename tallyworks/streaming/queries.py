"""Streaming jobs over a directory of input tables.

Each call processes the files added since the last call with the same ``output_dir`` and returns
the updated table. Without ``output_dir``, the job starts from scratch in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.runtime import resolve_output_dir, with_shuffle_partitions
from tallyworks.sources.merging import MergedTable
from tallyworks.sources.tables import read_table
from tallyworks.streaming import demand, loans, marketplace
from tallyworks.streaming.runner import read_stream

# Spark opens one state store per shuffle partition, and the ledger aggregation needs only a few.
STATE_STORE_PARTITIONS = 4


def stream_wb_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the latest WB stock per day from new snapshots."""
    return marketplace.update_wb_stock(
        read_stream(spark, data_dir, "wb_stock"), resolve_output_dir(spark, output_dir)
    )


def stream_ledger_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily OZ revenue, units and commission per organisation from new ledger exports."""
    stream_session = with_shuffle_partitions(spark, STATE_STORE_PARTITIONS)
    resolved_dir = resolve_output_dir(spark, output_dir)
    daily_df = marketplace.update_daily_ledger(
        read_stream(stream_session, data_dir, "oz_ledger"), resolved_dir
    )
    return MergedTable(
        spark, resolved_dir, marketplace.DAILY_LEDGER_TABLE, daily_df.schema
    ).read()


def stream_ad_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update weekly WB ad spend per organisation and SKU from new ad statistics."""
    stats_df = read_stream(spark, data_dir, "wb_ad_stats")
    campaigns_df = read_table(spark, data_dir, "wb_ad_ids")
    return marketplace.update_weekly_ad_spend(
        stats_df, campaigns_df, resolve_output_dir(spark, output_dir)
    )


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each organisation's current WB product cards from new catalogue pages."""
    return marketplace.update_current_cards(
        read_stream(spark, data_dir, "api_pages"), resolve_output_dir(spark, output_dir)
    )


def stream_loan_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly approval and default metrics per score band from new applications and outcomes."""
    applications_df, outcomes_df = (
        read_stream(spark, data_dir, name) for name in ("applications", "outcomes")
    )
    return loans.update_loan_bands(
        applications_df, outcomes_df, resolve_output_dir(spark, output_dir)
    )


def stream_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the last-value and mean forecasts for each product from new daily sales."""
    return demand.update_forecasts(
        read_stream(spark, data_dir, "daily_sales"),
        resolve_output_dir(spark, output_dir),
    )
