"""Scaling and binning based on a column's global min and max. Each operator reads its input twice."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from tallyworks.operators.allocation import with_group_aggregates


def reverse_scale(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the column reversed within its own range, so that its minimum maps to its maximum."""
    reversed_value = col("_high") - col(input_col) + col("_low")
    return (
        _with_min_max(df, input_col)
        .withColumn(output_col, reversed_value)
        .drop("_low", "_high")
    )


def rescale(
    df: DataFrame, input_col: str, output_col: str, value_at_min: int, value_at_max: int
) -> DataFrame:
    """Add the column min-max scaled to integers with half-even rounding; null if the column is constant."""
    scaled_offset = try_divide(
        (col(input_col) - col("_low")) * (value_at_max - value_at_min),
        col("_high") - col("_low"),
    )
    return (
        _with_min_max(df, input_col)
        .withColumn(output_col, bround(scaled_offset + value_at_min).cast("int"))
        .drop("_low", "_high")
    )


def with_equal_width_bins(df: DataFrame, input_col: str, n_bins: int) -> DataFrame:
    """Add ``bin_no``, ``bin_low`` and ``bin_high`` for equal-width bins. Input values must be finite."""
    min_value = col("_low")
    value_range = col("_high") - col("_low")
    unclamped_bin = coalesce(
        floor(try_divide((col(input_col) - min_value) * n_bins, value_range)), lit(0)
    )
    bin_no = col("bin_no")
    return (
        _with_min_max(df, input_col)
        .withColumn(
            "bin_no",
            when(
                col(input_col).isNotNull(), least(unclamped_bin, lit(n_bins - 1))
            ).cast("int"),
        )
        .withColumns(
            {
                "bin_low": min_value + bin_no * value_range / n_bins,
                "bin_high": min_value + (bin_no + 1) * value_range / n_bins,
            }
        )
        .drop("_low", "_high")
    )


def _with_min_max(df: DataFrame, input_col: str) -> DataFrame:
    return with_group_aggregates(
        df, _low=F.min(input_col).cast("double"), _high=F.max(input_col).cast("double")
    )
