"""Per-segment significance tests of each rule against a target, computed from a single frequency table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.distributions import chi_square_tail, student_t_two_sided
from tallyworks.functions.numbers import round_significant
from tallyworks.functions.text import look_up
from tallyworks.plans.scoring.loans import DEFAULTED, LoanBook, explode_segments

SEGMENT_RULE_KEYS = ("segment", "rule_no")


@dataclass(frozen=True)
class Thresholds:
    """Rule screening thresholds: minimum group size, significance level, top-N per segment and strong IV cutoff."""

    min_group_size: Mapping[str, int] = field(
        default_factory=lambda: {"all": 100, "first": 10, "repeat": 10}
    )
    alpha: float = 0.05
    listed: Mapping[str, int] = field(
        default_factory=lambda: {"all": 10, "first": 10, "repeat": 20}
    )
    strong_iv: float = 0.2


THRESHOLDS = Thresholds()


def summarise_categories(frequencies: DataFrame, target: str = DEFAULTED) -> DataFrame:
    """Compute the count, mean, variance and rank sums of the target per segment, rule and category.

    ``frequencies`` must be grouped by ``is_first`` and the target. Ties get their average rank, and
    ranks are centred on 0 to keep the sums small and avoid catastrophic cancellation.
    """
    value = col(target).cast("double")
    weight = col("labelled")
    rank = col("rank")
    rule_window = Window.partitionBy(*SEGMENT_RULE_KEYS).orderBy(target)
    cumulative_count = F.sum(weight).over(rule_window)
    tie_count = F.sum(weight).over(
        rule_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    total_count = F.sum(weight).over(
        rule_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    mean = try_divide(F.sum(weight * value), F.sum(weight))
    sum_of_squares = greatest(
        F.sum(weight * value * value) - F.sum(weight * value) * mean, lit(0.0)
    )
    return (
        explode_segments(frequencies)
        .withColumn("labelled", when(value.isNotNull(), col("n")).otherwise(0))
        .withColumn("rank", cumulative_count - (tie_count + total_count) / 2)
        .groupBy(*SEGMENT_RULE_KEYS, "category")
        .agg(
            F.sum("n").alias("application_count"),
            F.sum(weight).alias("labelled_count"),
            mean.alias("mean"),
            try_divide(sum_of_squares, F.sum(weight) - 1).alias("variance"),
            F.sum(weight * rank).alias("rank_sum"),
            F.sum(weight * rank * rank).alias("rank_squares"),
        )
    )


def profile_categories(book: LoanBook, category_stats: DataFrame) -> DataFrame:
    """Return each rule's categories per segment, with their total and labelled application counts."""
    category_count = (
        count("*").over(Window.partitionBy(*SEGMENT_RULE_KEYS)).alias("category_count")
    )
    return category_stats.select(
        "segment",
        book.rule_name(),
        "category",
        "application_count",
        "labelled_count",
        category_count,
    )


def run_significance_tests(category_stats: DataFrame) -> DataFrame:
    """Test each eligible rule per segment, using Welch's t-test for two categories and Kruskal-Wallis for more.

    Categories are counted before unlabelled applications are excluded. The t statistic is based on the
    lower category's mean minus the higher category's mean.
    """
    group_size = col("labelled_count")
    group_stats = struct(
        group_size.alias("n"), "mean", try_divide("variance", group_size).alias("error")
    )
    rule_stats = category_stats.groupBy(*SEGMENT_RULE_KEYS).agg(
        count("*").alias("category_count"),
        F.sum(group_size).alias("n"),
        F.min(group_size).alias("smallest_group"),
        min_by(group_stats, "category").alias("lower"),
        max_by(group_stats, "category").alias("upper"),
        F.sum(try_divide(col("rank_sum") ** 2, group_size)).alias("between"),
        F.sum("rank_squares").alias("overall"),
    )
    is_binary = col("category_count") == 2
    statistic, dof = col("statistic"), col("dof")
    (welch_t, welch_dof), (kruskal_h, kruskal_dof) = _welch_t_test(), _kruskal_wallis()
    return (
        rule_stats.where(
            (col("category_count") >= 2)
            & (col("smallest_group") >= when(is_binary, 2).otherwise(1))
        )
        .withColumns(
            {
                "test_name": when(is_binary, "t-test").otherwise("Kruskal-Wallis"),
                "statistic": when(is_binary, welch_t).otherwise(kruskal_h),
                "dof": when(is_binary, welch_dof).otherwise(kruskal_dof),
            }
        )
        .withColumn(
            "p_value",
            when(is_binary, student_t_two_sided(statistic, dof)).otherwise(
                chi_square_tail(statistic, dof)
            ),
        )
    )


def select_welch_tests(book: LoanBook, test_results: DataFrame) -> DataFrame:
    """Select the t-test results from ``run_significance_tests``, with both groups' sizes and means."""
    group_columns = [
        col(f"{side}.{measure}").alias(f"{measure}{index}")
        for measure in ("n", "mean")
        for index, side in enumerate(("lower", "upper"))
    ]
    return test_results.where(col("category_count") == 2).select(
        "segment", book.rule_name(), *group_columns, "statistic", "dof", "p_value"
    )


def select_kruskal_tests(book: LoanBook, test_results: DataFrame) -> DataFrame:
    """Select the Kruskal-Wallis results from ``run_significance_tests``."""
    return test_results.where(col("category_count") > 2).select(
        "segment", book.rule_name(), "category_count", "n", "statistic", "p_value"
    )


def screen_rules(
    book: LoanBook, test_results: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Filter test results by minimum group size and rank the most significant rules in each segment.

    No multiple-testing correction is applied.
    """
    is_significant = coalesce(col("p_value") < thresholds.alpha, lit(False))
    rank_window = Window.partitionBy("segment").orderBy(
        ~is_significant, round_significant(col("p_value"), 6), "rule_no"
    )
    rank = row_number().over(rank_window)
    top_rank = when(
        is_significant & (rank <= look_up(col("segment"), thresholds.listed)), rank
    )
    return filter_by_min_group_size(test_results, thresholds).select(
        "segment",
        book.rule_name(),
        "category_count",
        "test_name",
        "statistic",
        "p_value",
        is_significant.alias("significant"),
        top_rank.alias("top_rank"),
    )


def filter_by_min_group_size(
    test_results: DataFrame, thresholds: Thresholds
) -> DataFrame:
    return test_results.where(
        col("smallest_group") >= look_up(col("segment"), thresholds.min_group_size)
    )


def _welch_t_test() -> tuple[Column, Column]:
    lower, upper = col("lower"), col("upper")
    se_squared = lower["error"] + upper["error"]
    dof_denominator = lower["error"] ** 2 / (lower["n"] - 1) + upper["error"] ** 2 / (
        upper["n"] - 1
    )
    return try_divide(lower["mean"] - upper["mean"], sqrt(se_squared)), try_divide(
        se_squared**2, dof_denominator
    )


def _kruskal_wallis() -> tuple[Column, Column]:
    # The ratio of between-group to total rank variance already includes the tie correction.
    return (col("n") - 1) * try_divide("between", "overall"), col("category_count") - 1
