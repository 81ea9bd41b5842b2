"""Grids of vendor score by application score, with the latter reversed so higher means lower risk on both axes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyworks.functions.numbers import floor_bin, ratio
from tallyworks.operators.allocation import with_group_aggregates
from tallyworks.operators.scaling import reverse_scale
from tallyworks.plans.scoring.loans import DEFAULTED, LoanBook
from tallyworks.runtime import materialize

GRID_WIDTH = 100
CELL_KEYS = ("vendor_band", "flipped_band")


def aggregate_by_score(book: LoanBook) -> DataFrame:
    """Aggregate the measures for both grids by vendor band and score, for applications with a vendor score.

    Reversing the scale requires the overall score range. Pre-aggregating by score lets that range be
    computed from a small table, avoiding a second scan of the loan book.
    """
    first_loan_default, first_loan_yield = (
        when(col("is_first"), col(label)) for label in (DEFAULTED, "ltv_60")
    )
    per_score = (
        book.rows.withColumn("vendor_band", floor_bin(col("vendor_score"), GRID_WIDTH))
        .dropna(subset="vendor_band")
        .groupBy("vendor_band", "score")
        .agg(
            count_if((col("loan_serial") >= 0) & (col("is_issued") == 0)).alias(
                "declined"
            ),
            count(first_loan_default).alias("labelled"),
            F.sum(first_loan_default).alias("defaults"),
            count(first_loan_yield).alias("yields"),
            F.sum(first_loan_yield).alias("yield_sum"),
        )
    )
    reversed_scores = reverse_scale(materialize(per_score), "score", "flipped")
    return reversed_scores.withColumn(
        "flipped_band", floor_bin(col("flipped"), GRID_WIDTH)
    )


def build_declined_grid(per_score: DataFrame) -> DataFrame:
    """Count the applications that were not issued, per grid cell."""
    declined = per_score.where(col("score").isNotNull() & (col("declined") > 0))
    return declined.groupBy(*CELL_KEYS).agg(
        F.sum("declined").alias("application_count")
    )


def build_first_loan_grid(per_score: DataFrame) -> DataFrame:
    """Compute first-loan default rate and yield per cell, plus the overall default rate including null scores."""
    default_rate = ratio(F.sum("defaults"), F.sum("labelled"))
    return (
        with_group_aggregates(per_score, overall=default_rate)
        .where(col("score").isNotNull() & (col("labelled") + col("yields") > 0))
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("labelled").alias("labelled_count"),
            default_rate.alias("default_rate"),
            ratio(F.sum("yield_sum"), F.sum("yields")).alias("mean_ltv"),
            F.max("overall").alias("overall_default_rate"),
        )
    )


def pivot_grid(grid: DataFrame, measure: str) -> DataFrame:
    """Pivot the grid to one row per ``vendor_band`` and one column per ``flipped_band``. Empty cells are null.

    The pivot eagerly collects the distinct bands, so pass a materialised grid to avoid recomputing it.
    """
    return grid.groupBy("vendor_band").pivot("flipped_band").agg(F.max(measure))
