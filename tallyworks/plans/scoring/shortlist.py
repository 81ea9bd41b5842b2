"""Feature selection: keep high-IV rules that are not highly correlated with a higher-ranked selected rule."""

import sys
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from tallyworks.operators.prepare import quote_identifiers
from tallyworks.plans.scoring.significance import THRESHOLDS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CORRELATION = 0.7
# Sufficient statistics over rows where both rules are non-null: the count and the sums of x, y, x*x, y*y and x*y.
SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")
# Products of 16-bit digits, summed over ROWS_PER_MATMUL rows, are exact in double precision.
DIGIT_BITS = 16
ROWS_PER_MATMUL = 1 << 20
SHORTLIST_SCHEMA = "rule string, iv double, iv_rank int, closest_rule string, correlation double, pair_count long, verdict string"


def rule_correlations(applications: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each rule pair over the ``pair_count`` rows where both are non-null.

    The correlation is null if either rule is constant over those rows. Each task multiplies matrices instead
    of unpivoting pairs, and emits one row per rule pair. The sums are exact integers, so results do not
    lose precision on large values or depend on partitioning.
    """
    rule_values = applications.select(
        *(col(rule).cast("int") for rule in quote_identifiers(rules))
    )
    schema = "rule string, other_rule string, " + ", ".join(
        f"{name} decimal(38,0)" for name in SUM_COLUMNS
    )
    grouped_sums = rule_values.mapInArrow(_compute_pairwise_sums, schema).groupBy(
        "rule", "other_rule"
    )

    def co_moment(left: str, right: str) -> Column:
        return (col("n") * col(left + right) - col(left) * col(right)).cast("double")

    return grouped_sums.agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS)).select(
        "rule",
        "other_rule",
        try_divide(
            co_moment("x", "y"), sqrt(co_moment("x", "x") * co_moment("y", "y"))
        ).alias("correlation"),
        col("n").cast("bigint").alias("pair_count"),
    )


def shortlist_rules(
    information_values: DataFrame,
    correlations: DataFrame,
    iv_threshold: float = THRESHOLDS.strong_iv,
    max_corr: float = MAX_CORRELATION,
) -> DataFrame:
    """Greedily classify rules in ``iv_rank`` order as ``weak``, ``redundant`` (with ``closest_rule``) or ``kept``.

    Only a selected rule can be the ``closest_rule``, so a dropped rule never makes another redundant. This runs
    on the driver because each decision depends on earlier ones and the inputs scale only with the number of rules.
    """
    abs_corr = F.round(F.abs("correlation"), 9).alias("overlap")
    pairs = {
        (pair.rule, pair.other_rule): pair
        for pair in correlations.dropna().select("*", abs_corr).collect()
    }
    selected_rules, results = [], []
    for rule, iv, rank in (
        information_values.orderBy("iv_rank").select("rule", "iv", "iv_rank").collect()
    ):
        candidate_pairs = [
            pairs[rule, other_rule]
            for other_rule in selected_rules
            if (rule, other_rule) in pairs
        ]
        closest = max(candidate_pairs, key=lambda pair: pair.overlap, default=None)
        verdict = (
            "weak"
            if iv <= iv_threshold
            else "redundant" if closest and closest.overlap > max_corr else "kept"
        )
        closest_fields = (
            (closest.other_rule, closest.correlation, closest.pair_count)
            if closest
            else (None, None, None)
        )
        results.append((rule, iv, rank, *closest_fields, verdict))
        if verdict == "kept":
            selected_rules.append(rule)
    return information_values.sparkSession.createDataFrame(results, SHORTLIST_SCHEMA)


def _compute_pairwise_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rules, totals = [], 0
    for batch in batches:
        rules = batch.column_names
        for offset in range(0, len(batch), ROWS_PER_MATMUL):
            values = (
                batch.slice(offset, ROWS_PER_MATMUL)
                .to_tensor(null_to_nan=True)
                .to_numpy()
            )
            totals = totals + _compute_moment_matrices(values)
    if rules:
        n, x, xx, xy = totals
        sums = (
            pa.array(matrix.ravel(), pa.decimal128(38))
            for matrix in (n, x, x.T, xx, xx.T, xy)
        )
        yield pa.record_batch(
            [*map(pa.array, zip(*product(rules, rules))), *sums],
            ["rule", "other_rule", *SUM_COLUMNS],
        )


def _compute_moment_matrices(values: np.ndarray) -> np.ndarray:
    """Return the n, x, xx and xy matrices for a chunk of rows, as Python integers. NaN is treated as missing."""
    valid_mask = np.isfinite(values).astype(float)
    filled = np.nan_to_num(values)
    digits = {0: filled}
    if np.abs(filled).max() >= 1 << DIGIT_BITS:
        digits[DIGIT_BITS], digits[0] = np.divmod(filled, 1 << DIGIT_BITS)

    def exact_matmul(left: np.ndarray, right: np.ndarray, shift: int = 0) -> np.ndarray:
        return (left.T @ right).astype(np.int64).astype(object) << shift

    shift_pairs = list(product(digits, digits))
    return np.array(
        [
            exact_matmul(valid_mask, valid_mask),
            sum(
                exact_matmul(digit, valid_mask, shift)
                for shift, digit in digits.items()
            ),
            sum(
                exact_matmul(digits[i] * digits[j], valid_mask, i + j)
                for i, j in shift_pairs
            ),
            sum(exact_matmul(digits[i], digits[j], i + j) for i, j in shift_pairs),
        ]
    )
