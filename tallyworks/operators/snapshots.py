"""Operators for periodic snapshots, such as stock levels: latest daily snapshot, interpolation and state intervals."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from tallyworks.functions.aggregates import sum_typed_columns
from tallyworks.period import Period


def latest_snapshot(
    df: DataFrame, keys: Sequence[str], minute_col: str, tolerance_minutes: int
) -> DataFrame:
    """Keep each key's rows within ``tolerance_minutes`` of its latest minute and in the same clock hour.

    ``minute_col`` holds minutes since midnight, so ``keys`` must include the date. Pre-aggregate
    snapshots by minute to keep window partitions small regardless of the raw row count per key.
    """
    latest_minute = col("_latest")
    cutoff_minute = greatest(
        latest_minute - (tolerance_minutes - 1), latest_minute - latest_minute % 60
    )
    return (
        df.withColumn("_latest", F.max(minute_col).over(Window.partitionBy(*keys)))
        .where(col(minute_col) >= cutoff_minute)
        .drop("_latest")
    )


def interpolate_days(
    df: DataFrame, keys: Sequence[str], date_col: str, level_col: str, period: Period
) -> DataFrame:
    """Return one row per key and day of the period, filling gaps by linear interpolation.

    Expects at most one observation per key and day, all within the period. The last level is
    forward-filled, and days before the first observation are null. Each observation is exploded
    into the days up to the next one, which avoids a calendar join.
    """
    is_first = lag(date_col).over(Window.partitionBy(*keys).orderBy(date_col)).isNull()
    start_offset = when(is_first, datediff(lit(period.start), date_col)).otherwise(0)
    segments_df = df.withColumns(
        {
            **_interpolation_segment(keys, date_col, level_col, period),
            "_lead_in": start_offset,
        }
    )
    offset = col("_offset")
    return segments_df.withColumn(
        "_offset", explode(sequence("_lead_in", col("_days") - 1))
    ).select(
        *keys,
        date_add(date_col, offset).alias(date_col),
        (offset == 0).alias("observed"),
        when(offset >= 0, col(level_col) + col("_rise") * offset / col("_days")).alias(
            level_col
        ),
    )


def with_level_days(
    df: DataFrame, keys: Sequence[str], date_col: str, level_col: str, period: Period
) -> DataFrame:
    """Add ``level_days``: the sum of interpolated levels from each observation up to the next.

    Summing this column gives the same total as ``interpolate_days`` without exploding to daily rows.
    """
    segment_days = col("_days")
    return (
        df.withColumns(_interpolation_segment(keys, date_col, level_col, period))
        .withColumn(
            "level_days",
            col(level_col).cast("double") * segment_days
            + col("_rise") * (segment_days - 1) / 2,
        )
        .drop("_days", "_rise")
    )


def compute_state_intervals(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    state_col: str,
    end_date: date,
    amount_types: Mapping[str, str],
) -> DataFrame:
    """Collapse each key's consecutive rows with the same state into intervals (gaps and islands).

    Each interval has ``start_date``, ``end_date``, ``days`` and the sums of the columns in ``amount_types``. It lasts
    until the next state change, or through ``end_date``. Expects at most one observation per key and day, plus a few
    null-state rows that only contribute amounts. Rows before a key's first observation are dropped.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col, col(state_col).isNull())
    cumulative_window, preceding_window = (
        date_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    has_changed = col(state_col).isNotNull() & ~col(state_col).eqNullSafe(
        last(state_col, ignorenulls=True).over(preceding_window)
    )
    next_start = lead("start_date").over(
        Window.partitionBy(*keys).orderBy("start_date")
    )
    return (
        df.withColumn("start_date", when(has_changed, col(date_col)))
        .withColumn("start_date", F.max("start_date").over(cumulative_window))
        .dropna(subset="start_date")
        .groupBy(*keys, "start_date")
        .agg(F.max(state_col).alias(state_col), *sum_typed_columns(amount_types))
        .withColumn("end_date", coalesce(date_sub(next_start, 1), lit(end_date)))
        .withColumn("days", datediff("end_date", "start_date") + 1)
    )


def _interpolation_segment(
    keys: Sequence[str], date_col: str, level_col: str, period: Period
) -> dict[str, Column]:
    """Return columns for the day count and level change up to the next observation or the end of the period."""
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    next_date = coalesce(lead(date_col).over(date_window), date_add(lit(period.end), 1))
    level_delta = coalesce(lead(level_col).over(date_window) - col(level_col), lit(0))
    return {"_days": datediff(next_date, date_col), "_rise": level_delta.cast("double")}
