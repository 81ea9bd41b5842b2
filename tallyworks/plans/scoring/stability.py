"""Monthly drift of rule and score distributions relative to a baseline period."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, rint, struct, when

from tallyworks.functions.dates import month_start
from tallyworks.operators.prepare import count_combinations
from tallyworks.plans.scoring.bands import BAND_WIDTH
from tallyworks.plans.scoring.loans import LoanBook
from tallyworks.plans.scoring.ranking import SHARE_EPSILON
from tallyworks.runtime import materialize

BASELINE_CUTOFF = date(2024, 7, 1)
SCORES = ("score", "vendor_score")


def compute_psi(book: LoanBook, baseline_cutoff: date = BASELINE_CUTOFF) -> DataFrame:
    """Compute the population stability index (PSI) of every rule and score for each month after the baseline.

    Rules are binned by value and scores by band, with one extra bin for missing and infinite values.
    The PSI is null if the baseline is empty. The data is scanned once; later steps use only the bin counts.
    """
    monitoring_month = when(
        col("application_date") >= baseline_cutoff, month_start("application_date")
    )
    banded = book.rows.withColumns(
        {
            "month_start": monitoring_month,
            **{name: _band_index(col(name)) for name in SCORES},
        }
    )
    features = LoanBook(banded, book.rules).with_features(SCORES)
    counts = count_combinations(
        features.unpivoted("month_start"), often_null=["category"]
    )
    period_total = F.sum("n").over(Window.partitionBy("rule_no", "month_start"))
    bin_key = struct("category").alias("bin")
    bin_counts = materialize(
        counts.select(
            "rule_no", "month_start", bin_key, "n", period_total.alias("size")
        )
    )

    def with_share(df: DataFrame, period: str) -> DataFrame:
        return (
            df.withColumn(f"{period}_share", col("n") / col("size"))
            .withColumnRenamed("n", period)
            .drop("size")
        )

    actual = with_share(bin_counts.dropna(subset="month_start"), "month")
    baseline = with_share(
        bin_counts.where(col("month_start").isNull()).drop("month_start"), "baseline"
    )
    expected = baseline.join(
        actual.select("rule_no", "month_start").distinct(), "rule_no"
    )
    p_actual, p_expected = (
        coalesce(f"{period}_share", lit(SHARE_EPSILON))
        for period in ("month", "baseline")
    )
    return (
        actual.join(expected, ["rule_no", "month_start", "bin"], "full")
        .groupBy(features.rule_name().alias("feature"), "month_start")
        .agg(
            coalesce(F.sum("baseline"), lit(0)).alias("baseline_count"),
            F.sum("month").alias("month_count"),
            when(
                F.sum("baseline") > 0,
                F.sum((p_actual - p_expected) * log(p_actual / p_expected)),
            ).alias("psi"),
        )
    )


def _band_index(score: Column) -> Column:
    """Return the band index as a double, which unlike the result of ``floor`` cannot overflow for a finite score."""
    quotient = score / BAND_WIDTH
    rounded = rint(quotient)
    return when(
        F.abs(quotient) < float("inf"), rounded - (rounded > quotient).cast("int")
    )
