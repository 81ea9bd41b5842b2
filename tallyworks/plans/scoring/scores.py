"""Distributions, correlations and discriminatory power of the application and vendor scores."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tallyworks.functions.aggregates import UNITS, pearson, sum_measures
from tallyworks.functions.dates import month_start
from tallyworks.functions.numbers import finite, ratio, weighted_sum
from tallyworks.operators.allocation import with_group_aggregates
from tallyworks.operators.ordering import with_running_totals
from tallyworks.operators.prepare import union_by_name
from tallyworks.operators.scaling import rescale, with_equal_width_bins
from tallyworks.plans.scoring.loans import (
    DEFAULTED,
    SEGMENTS,
    LoanBook,
    explode_segments,
)
from tallyworks.runtime import materialize
from tallyworks.sources.schemas import RULES

# Sign that makes each score increase with risk: a higher vendor score means lower risk.
RISK_DIRECTION = {"score": 1, "vendor_score": -1}
SCORES = tuple(RISK_DIRECTION)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000
# Scaled scores for the minimum and maximum weighted sum, respectively.
SCORE_SCALE = (999, 100)
DEFAULT_WEIGHTS = {
    rule: 0.5 + rule_no % 7 / 4 for rule_no, rule in enumerate(RULES, start=1)
}


def compute_weighted_score(
    applications: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute each application's weighted sum of rule values, both raw and rescaled to ``SCORE_SCALE``."""
    raw_scores = materialize(
        applications.select("application_id", weighted_sum(weights).alias("raw_score"))
    )
    return rescale(raw_scores, "raw_score", "scaled_score", *SCORE_SCALE)


def compute_histogram(book: LoanBook, num_bins: int = 100) -> DataFrame:
    """Compute histograms of both scores using shared bin edges. Missing values are counted in a null bin."""
    counts = (
        _unpivot_scores(book)
        .groupBy("score_type", finite(col("value")).alias("value"))
        .count()
    )
    return (
        with_equal_width_bins(materialize(counts), "value", num_bins)
        .groupBy("score_type", "bin_no", "bin_low", "bin_high")
        .agg(F.sum("count").alias("value_count"))
    )


def compute_monthly_percentiles(
    book: LoanBook, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of both scores per application month, using mergeable quantile sketches."""
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        _unpivot_scores(book, "application_date")
        .dropna(subset="value")
        .groupBy("score_type", month_start("application_date").alias("month_start"))
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select("*", posexplode("quantiles").alias("position", "score_value"))
        .withColumn("pct", lit(list(percentiles))[col("position")])
        .select("score_type", "month_start", "pct", "value_count", "score_value")
    )


def compute_correlation_matrix(
    book: LoanBook, columns: Sequence[str] = (*SCORES, DEFAULTED)
) -> DataFrame:
    """Compute the Pearson correlation matrix in one pass, using pairwise-complete observations."""
    cells = []
    for row_name, column_name in product(columns, repeat=2):
        x, y = (book.column(name) for name in sorted((row_name, column_name)))
        cells.append(
            struct(
                lit(row_name).alias("row_name"),
                lit(column_name).alias("column_name"),
                count_if(x.isNotNull() & y.isNotNull()).alias("pair_count"),
                pearson(x, y).alias("correlation"),
            )
        )
    return book.rows.agg(array(*cells).alias("cells")).select(inline("cells"))


def compute_auc_ks(book: LoanBook) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov (KS) statistic of both scores per segment.

    Both metrics use cumulative counts of good and bad loans over the distinct risk values, which
    avoids comparing loans pairwise.
    """
    group_keys = ["segment", "score_type"]
    risk_exprs = {
        name: col(name).cast("double") * sign for name, sign in RISK_DIRECTION.items()
    }
    labelled = book.rows.where(col(DEFAULTED).isin(0, 1)).withColumns(risk_exprs)
    counts = (
        explode_segments(
            labelled.unpivot(
                ["is_first", DEFAULTED], list(SCORES), "score_type", "risk"
            ).dropna(subset="risk")
        )
        .groupBy(*group_keys, "risk")
        .agg(*sum_measures({"bad": DEFAULTED, "good": f"1 - {DEFAULTED}"}, UNITS))
    )
    cumulative = with_running_totals(
        counts,
        group_keys,
        [asc("risk")],
        bad_so_far=col("bad"),
        good_so_far=col("good"),
    )
    total_bad = col("all_bad")
    total_good = col("all_good")
    roc_points = with_group_aggregates(
        cumulative, group_keys, all_bad=F.sum("bad"), all_good=F.sum("good")
    ).withColumns(
        {
            "pairs_won": ratio(col("bad"), total_bad)
            * ratio(col("good_so_far") - col("good") / 2, total_good),
            "distance": F.abs(
                ratio(col("bad_so_far"), total_bad)
                - ratio(col("good_so_far"), total_good)
            ),
        }
    )
    all_groups = (
        book.rows.sparkSession.range(0, 1, 1, 1)
        .select(explode(lit(list(SEGMENTS))).alias("segment"))
        .withColumn("score_type", explode(lit(list(SCORES))))
    )
    return (
        union_by_name([roc_points, all_groups])
        .groupBy(*group_keys)
        .agg(
            *sum_measures({"bad_count": "bad", "good_count": "good"}, UNITS),
            F.sum("pairs_won").alias("auc"),
            F.max("distance").alias("ks"),
        )
    )


def _unpivot_scores(book: LoanBook, *id_columns: str) -> DataFrame:
    return book.rows.unpivot(list(id_columns), list(SCORES), "score_type", "value")
