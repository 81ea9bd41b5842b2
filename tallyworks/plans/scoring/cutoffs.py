"""Backtest pairs of application and vendor score cutoffs, and identify the Pareto-efficient pairs.

Each application is counted once, in the grid cell of the strictest policy that accepts it. Policy metrics are
cumulative sums along both axes of the grid, so the work after the scan is bounded by the grid size.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    call_function,
    col,
    desc,
    explode,
    lit,
    when,
)

from tallyworks.functions.aggregates import REAL, UNITS, sum_typed_columns
from tallyworks.functions.numbers import finite, ratio
from tallyworks.operators.prepare import union_by_name
from tallyworks.plans.scoring.loans import DEFAULTED, LoanBook

SCORE_LIMITS = range(150, 1001, 50)
VENDOR_FLOORS = range(300, 851, 50)
MIN_LABELLED = 100
POLICY_KEYS = ("score_limit", "vendor_floor")
POLICY_MEASURES = dict.fromkeys(
    ("accepted", "issued", "labelled", "defaults", "valued"), UNITS
) | {"ltv": REAL}


def backtest_policies(
    book: LoanBook,
    score_limits: Sequence[int] = SCORE_LIMITS,
    vendor_floors: Sequence[int] = VENDOR_FLOORS,
    min_labelled: int = MIN_LABELLED,
) -> DataFrame:
    """Return one row per policy, where a policy accepts ``score < score_limit and vendor_score >= vendor_floor``.

    Only applications with both scores are included. ``swap_in`` counts those accepted but not issued, and ``swap_out``
    those issued but declined by the policy. Default rate and yield are observed only for accepted, issued loans.
    Among policies with at least ``min_labelled`` labelled loans, a policy is ``efficient`` unless another dominates
    it: accepts at least as many at an equal or lower default rate, and is strictly better on one of the two.
    """
    limits, floors = (
        lit(sorted(set(values))).cast("array<int>")
        for values in (score_limits, vendor_floors)
    )
    grid = book.rows.sparkSession.range(0, 1, 1, 1).select(
        explode(limits).alias("score_limit"), explode(floors).alias("vendor_floor")
    )
    cells = (
        union_by_name([_assign_strictest_policy(book, limits, floors), grid])
        .groupBy(*POLICY_KEYS)
        .agg(*sum_typed_columns(POLICY_MEASURES))
    )
    # Loans that no policy accepts have a null limit or floor, but still count towards every policy's swap_out.
    policies = cells.withColumn(
        "all_issued", F.sum("issued").over(Window.partitionBy())
    ).dropna(subset=list(POLICY_KEYS))
    for running_window in (
        Window.partitionBy("vendor_floor").orderBy("score_limit"),
        Window.partitionBy("score_limit").orderBy(desc("vendor_floor")),
    ):
        policies = policies.withColumns(
            {name: F.sum(name).over(running_window) for name in POLICY_MEASURES}
        )
    return policies.select(
        *POLICY_KEYS,
        col("accepted").alias("accepted_count"),
        (col("accepted") - col("issued")).alias("swap_in"),
        (col("all_issued") - col("issued")).alias("swap_out"),
        col("labelled").alias("labelled_count"),
        ratio(col("defaults"), col("labelled")).alias("default_rate"),
        ratio(col("ltv"), col("valued")).alias("mean_ltv"),
        _is_pareto_efficient(min_labelled).alias("efficient"),
    )


def _assign_strictest_policy(
    book: LoanBook, limits: Column, floors: Column
) -> DataFrame:
    """Return each application's strictest accepting policy and its contribution to ``POLICY_MEASURES``."""
    issued = col("is_issued") == 1
    ltv = finite(col("ltv_60"))
    count_conditions = {
        "accepted": lit(True),
        "issued": issued,
        "labelled": issued & col(DEFAULTED).isin(0, 1),
        "defaults": issued & (col(DEFAULTED) == 1),
        "valued": issued & ltv.isNotNull(),
    }
    return book.rows.where(
        col("score").isNotNull() & finite(col("vendor_score")).isNotNull()
    ).select(
        array_min(F.filter(limits, lambda limit: col("score") < limit)).alias(
            "score_limit"
        ),
        array_max(F.filter(floors, lambda floor: col("vendor_score") >= floor)).alias(
            "vendor_floor"
        ),
        *(
            condition.cast("int").alias(name)
            for name, condition in count_conditions.items()
        ),
        when(issued, ltv).alias("ltv"),
    )


def _is_pareto_efficient(min_labelled: int) -> Column:
    """Flag policies whose default rate is the lowest at their volume and strictly lower than at any higher volume."""
    # Distinct rates can be equal as doubles when loan counts are very large, so compare them to 24 decimal places.
    scale_factor = lit(Decimal(10**12))
    loan_count = col("labelled")
    scaled = col("defaults") * scale_factor
    exact_rate = array(
        *(
            call_function("div", part, loan_count)
            for part in (scaled, scaled % loan_count * scale_factor)
        )
    )
    rate = when(col("labelled") >= max(min_labelled, 1), exact_rate)
    higher_volume_window = Window.orderBy(desc("accepted")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    same_volume_min = F.min(rate).over(Window.partitionBy("accepted"))
    higher_volume_min = F.min(rate).over(higher_volume_window)
    return (
        rate.isNotNull()
        & (rate == same_volume_min)
        & (higher_volume_min.isNull() | (rate < higher_volume_min))
    )
