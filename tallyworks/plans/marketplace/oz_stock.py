"""OZ stock aggregations. Snapshots from the same day are summed, and missing days are not filled."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, to_date, when

from tallyworks.functions.aggregates import UNITS, total
from tallyworks.period import Period


def stock_by_day(snapshots_df: DataFrame, since: date) -> DataFrame:
    """Aggregate stock per day, organisation and article."""
    return _aggregate_daily_stock(
        snapshots_df.where(col("created_at") >= lit(since).cast("timestamp_ntz")),
        "organization_id",
        "article",
    )


def article_stock_levels(snapshots_df: DataFrame, period: Period) -> DataFrame:
    """Return each article's average stock over its observed days and its closing stock on the period end date."""
    daily_df = _aggregate_daily_stock(
        snapshots_df.where(
            period.has_moment("created_at") & col("article").isNotNull()
        ),
        "article",
    )
    return daily_df.groupBy("article").agg(
        count("*").alias("observed_days"),
        F.max(when(col("stock_date") == period.end, col("stock"))).alias(
            "closing_stock"
        ),
        avg("stock").alias("avg_stock"),
    )


def _aggregate_daily_stock(snapshots_df: DataFrame, *keys: str) -> DataFrame:
    return snapshots_df.groupBy(to_date("created_at").alias("stock_date"), *keys).agg(
        count("*").alias("capture_count"),
        total("promised_amount + free_to_sell_amount + reserved_amount", UNITS).alias(
            "stock"
        ),
    )
