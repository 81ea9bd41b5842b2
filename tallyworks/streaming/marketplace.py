"""Incremental updates for marketplace stock, ledger totals, ad spend and the product catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyworks.functions.aggregates import MONEY, total
from tallyworks.operators.ordering import latest_per_key
from tallyworks.plans.marketplace.advertising import campaign_owners, weekly_spend
from tallyworks.plans.marketplace.catalog import RECENCY_COLUMNS, flatten_cards
from tallyworks.plans.marketplace.oz_ledger import LEDGER_MEASURES
from tallyworks.plans.marketplace.wb_stock import (
    get_latest_snapshots,
    sum_on_hand_by_day,
    sum_on_hand_by_minute,
)
from tallyworks.sources.changelog import ChangeLog
from tallyworks.sources.merging import MergedTable, accumulate_by
from tallyworks.sources.pages import payload
from tallyworks.sources.tables import write_partition
from tallyworks.streaming.runner import process_available_files, upsert_running_totals

DAILY_LEDGER_TABLE = "oz_ledger_daily"


def update_wb_stock(stock: DataFrame, output_dir: str) -> DataFrame:
    """Update and return each day's latest stock per SKU and organisation.

    The table stores only the per-minute rows of each day's latest snapshot. New data can evict minutes
    from that snapshot but never restore them, so superseded rows are permanently deleted.
    """
    schema = sum_on_hand_by_minute(stock).schema
    table = MergedTable(
        stock.sparkSession,
        output_dir,
        "wb_stock_current",
        schema,
        partition_by="stock_date",
    )
    accumulate = accumulate_by("sku", "stock_date", "minute", "organization_id")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            sum_on_hand_by_minute(batch),
            lambda target, changes: get_latest_snapshots(accumulate(target, changes)),
            batch_id,
        )

    return sum_on_hand_by_day(process_available_files(stock, table, process_batch))


def update_daily_ledger(ledger: DataFrame, output_dir: str) -> DataFrame:
    """Update and return OZ units, revenue and commission per day and organisation.

    Key cardinality is low regardless of ledger size, so the running totals are kept in Spark's
    state store and each batch upserts the ones that changed.
    """
    keys = ("accrual_date", "org")
    daily_totals = (
        ledger.where(col("accrual_date").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            LEDGER_MEASURES["sales_with_return"].total().alias("net_units"),
            total("amount", MONEY).alias("net_amount"),
            *(
                LEDGER_MEASURES[name].total().alias(name)
                for name in ("revenue_spp", "revenue_op", "commission")
            ),
        )
    )
    table = MergedTable(
        ledger.sparkSession, output_dir, DAILY_LEDGER_TABLE, daily_totals.schema
    )
    return upsert_running_totals(daily_totals, table, keys)


def update_weekly_ad_spend(
    stats: DataFrame, campaigns: DataFrame, output_dir: str
) -> DataFrame:
    """Update and return WB ad spend per week, organisation and SKU. ``campaigns`` is a static table."""
    owners = campaign_owners(campaigns)
    schema = weekly_spend(stats, owners).schema
    table = MergedTable(
        stats.sparkSession,
        output_dir,
        "wb_ad_spend_weekly",
        schema,
        partition_by="week_start",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            weekly_spend(batch, owners),
            accumulate_by("week_start", "org", "sku"),
            batch_id,
        )

    return process_available_files(stats, table, process_batch)


def update_current_cards(pages: DataFrame, output_dir: str) -> DataFrame:
    """Update and return the latest card per organisation and SKU. Malformed pages go to ``unreadable_card_pages``."""

    def get_latest_cards(cards: DataFrame) -> DataFrame:
        return latest_per_key(cards, ["org", "sku"], RECENCY_COLUMNS)

    def extract_cards(card_pages: DataFrame) -> DataFrame:
        return get_latest_cards(
            flatten_cards(card_pages).drop("created_at").dropna(subset="sku")
        )

    table = ChangeLog(
        pages.sparkSession,
        output_dir,
        "wb_cards_current",
        extract_cards(pages).schema,
        get_latest_cards,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        malformed = batch.where(payload("cards").isNull()).withColumn(
            "batch_id", lit(batch_id)
        )
        write_partition(
            malformed, output_dir, "unreadable_card_pages", {"batch_id": batch_id}
        )
        table.append(extract_cards(batch), batch_id)

    current = process_available_files(
        pages.where(col("kind") == "cards"), table, process_batch
    )
    return current.select(
        "org",
        "sku",
        "article",
        "subject",
        "brand",
        "title",
        "manager",
        "updated_at",
        "fetch_id",
    )
