"""Volume, approval, default and yield metrics per score band or rule value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col

from tallyworks.functions.numbers import floor_bin, format_percent, format_whole
from tallyworks.plans.scoring.loans import LoanBook, explode_segments

# Maps each metric name to its input column and Spark aggregate function. A plain list of columns
# is shorthand for the mean of each.
Metrics = Mapping[str, tuple[str, str]] | Sequence[str]

BAND_METRICS = {
    "application_count": ("application_id", "count"),
    "outcome_count": ("loan_id", "count"),
    "issued_at_count": ("issued_at", "count"),
    "mean_debt": ("main_debt", "mean"),
    "mean_vendor_score": ("vendor_score", "mean"),
    "issue_rate": ("is_issued", "mean"),
    "fpd_rate": ("fpd_30", "mean"),
    "mean_surplus": ("surplus_60", "mean"),
    "mean_ltv": ("ltv_60", "mean"),
    "default_rate": ("dpd_20_75", "mean"),
}
PERCENTAGES = ("issue_rate", "fpd_rate", "mean_surplus", "mean_ltv", "default_rate")
BAND_WIDTH = 50


def compute_band_metrics(
    book: LoanBook,
    column: str = "score",
    width: int | float = BAND_WIDTH,
    metrics: Metrics = BAND_METRICS,
) -> DataFrame:
    """Compute metrics per band of ``column``, for all applications and for first loans."""
    banded = book.rows.withColumn("band", floor_bin(book.column(column), width)).dropna(
        subset="band"
    )
    return (
        explode_segments(banded)
        .where(col("segment") != "repeat")
        .groupBy("segment", "band")
        .agg(*_build_agg_exprs(metrics))
    )


def compute_metrics_by_rule_value(
    book: LoanBook, metrics: Metrics = BAND_METRICS
) -> DataFrame:
    """Compute metrics for each non-null value of each rule."""
    inputs = dict.fromkeys(column for column, _ in _normalise_metrics(metrics).values())
    aggregated = (
        book.unpivoted(*inputs)
        .dropna(subset="category")
        .groupBy("rule_no", "category")
        .agg(*_build_agg_exprs(metrics))
    )
    return aggregated.select(book.rule_name(), "category", *_normalise_metrics(metrics))


def format_metrics(
    df: DataFrame,
    metrics: Sequence[str] = tuple(BAND_METRICS),
    percentages: Sequence[str] = PERCENTAGES,
) -> DataFrame:
    """Format metrics as strings: percentages with one decimal place, all others as whole numbers."""
    return df.withColumns(
        {
            name: (format_percent if name in percentages else format_whole)(col(name))
            for name in metrics
        }
    )


def _normalise_metrics(metrics: Metrics) -> Mapping[str, tuple[str, str]]:
    return (
        metrics
        if isinstance(metrics, Mapping)
        else {column: (column, "mean") for column in metrics}
    )


def _build_agg_exprs(metrics: Metrics) -> list[Column]:
    return [
        call_function(agg_func, col(column)).alias(name)
        for name, (column, agg_func) in _normalise_metrics(metrics).items()
    ]
