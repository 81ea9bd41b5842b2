"""Operators for daily time series in long format: series keys, date ``ds`` and value ``y``.

A series has at most one row per day, so window and array sizes are bounded by the number of days,
however many raw rows were aggregated. After one shuffle by key, no further shuffle is needed.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    explode,
    first,
    flatten,
    floor,
    get,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def fill_missing_days(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rows for missing days between each series' first and last date, with all measures set to 0."""
    days_to_next = coalesce(datediff(lead("ds").over(_time_window(keys)), "ds"), lit(1))
    offset = col("_offset")
    measures = [name for name in df.columns if name not in (*keys, "ds")]
    return (
        df.withColumn("_gap", days_to_next)
        .withColumn("_offset", explode(sequence(lit(0), col("_gap") - 1)))
        .select(
            *keys,
            date_add("ds", offset).alias("ds"),
            *(
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )


def collect_sorted_days() -> Column:
    """Collect a series' (ds, y) pairs into an array sorted by ascending date."""
    return sort_array(collect_list(struct("ds", "y")))


def pack_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with its ``first_day``, length ``n`` and ``values``, zero-filling missing days."""
    days = col("_days")

    def fill_preceding_gap(day: Column, index: Column) -> Column:
        n_missing = coalesce(
            datediff(day["ds"], get(days, index - 1)["ds"]) - 1, lit(0)
        )
        return concat(array_repeat(lit(0), n_missing), array(day["y"]))

    values = when(size(days) == col("n"), days["y"]).otherwise(
        flatten(transform(days, fill_preceding_gap))
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.min("ds").alias("first_day"),
            (datediff(F.max("ds"), F.min("ds")) + 1).alias("n"),
            collect_sorted_days().alias("_days"),
        )
        .select(*keys, "first_day", "n", values.alias("values"))
    )


def difference(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``y`` with its lag-1 ``difference`` and the series' ``first_value``, dropping the first day."""
    window = _time_window(keys)
    diff_cols = {
        "difference": col("y") - lag("y").over(window),
        "first_value": first("y").over(_cumulative_window(keys)),
    }
    return (
        df.withColumns({**diff_cols, "_day": row_number().over(window)})
        .where(col("_day") > 1)
        .drop("_day", "y")
    )


def undifference(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Invert ``difference``, adding the ``cumulative_change`` and the ``restored`` value."""
    return (
        df.withColumn(
            "cumulative_change", F.sum("difference").over(_cumulative_window(keys))
        )
        .withColumn("restored", col("first_value") + col("cumulative_change"))
        .drop("first_value")
    )


def rolling_mean(df: DataFrame, keys: Sequence[str], window_size: int) -> DataFrame:
    """Add the trailing mean over ``window_size`` days, including the current one; null until the window is full."""
    window = _time_window(keys).rowsBetween(1 - window_size, Window.currentRow)
    return df.withColumn(
        "rolling_mean",
        when(count("y").over(window) == window_size, avg("y").over(window)),
    )


def floored_balance(df: DataFrame, keys: Sequence[str], opening: Column) -> DataFrame:
    """Add the running ``balance`` of ``delta``, floored at 0 from the second row onwards.

    ``opening`` is read from the first row. Flooring at each step is equivalent to subtracting the most
    negative cumulative sum so far from the current one, which avoids recursion.
    """
    window = _cumulative_window(keys)
    temp_cols = {
        "_sum": first(opening).over(window) + F.sum("delta").over(window),
        "_row": count("*").over(window),
    }
    running_min = least(F.min(when(col("_row") > 1, col("_sum"))).over(window), lit(0))
    return (
        df.withColumns(temp_cols)
        .withColumn("balance", col("_sum") - running_min)
        .drop(*temp_cols)
    )


def train_split_index(length: Column, train_fraction: float) -> Column:
    """Return the number of days before the test set: exactly floor(train_fraction * length)."""
    return floor(length * lit(Decimal(str(train_fraction)))).cast("int")


def with_split_roles(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float,
    skip_days: int,
    holdout_days: int,
) -> DataFrame:
    """Add a zero-based ``day_no`` and label each day for two chronological train/test splits.

    ``fraction_role`` trains on the first ``train_fraction`` of days, excluding the first ``skip_days``;
    ``holdout_role`` trains on all but the last ``holdout_days``.
    """
    day_no, length = col("day_no"), col("_length")
    numbered_df = df.withColumns(
        {
            "day_no": count("*").over(_cumulative_window(keys)) - 1,
            "_length": count("*").over(
                _time_window(keys).rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    fraction_role = when(
        day_no >= train_split_index(length, train_fraction), "test"
    ).when(day_no < skip_days, "skipped")
    holdout_role = when(day_no >= length - holdout_days, "test")
    role_cols = {
        "fraction_role": fraction_role.otherwise("train"),
        "holdout_role": holdout_role.otherwise("train"),
    }
    return numbered_df.withColumns(role_cols).drop("_length")


def _time_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ds")


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return _time_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
