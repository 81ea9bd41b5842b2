"""Iterative proportional fitting (Deming and Stephan, 1940) of token counts, using only built-in Spark functions.

A cell is a combination of categories, one from each dimension. A sweep scales the cell weights to the target
marginals of each dimension in turn, and sweeps are repeated until all marginals converge.
"""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    max_by,
    rank,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyworks.functions.arrays import array_sum, let
from tallyworks.llm.corpus import staged
from tallyworks.operators.allocation import with_group_aggregates
from tallyworks.runtime import materialize

logger = logging.getLogger(__name__)

# Weights by category, or an exponent applied to the corpus shares: 1 preserves them and 0 makes them uniform.
Target = Mapping[str | None, float] | float

# Clamp the weights, which would otherwise grow or shrink indefinitely under infeasible targets.
SMALLEST_WEIGHT, LARGEST_WEIGHT = 1e-30, 1e6
TOLERANCE = 1e-4
# Minimum and maximum sweeps per Spark job. Fewer cells allow more sweeps.
SWEEPS_PER_JOB = (5, 500)
MAX_JOBS = 60
# Weights have stabilized once a job changes the marginals by less than this fraction of their remaining gap.
CONVERGENCE_THRESHOLD = 1e-3
CELLS_PER_TASK = 100_000


def rake(
    cells: DataFrame, targets: Mapping[str, Target], keep_share: float
) -> DataFrame:
    """Fit a sampling ``probability`` per cell so that every expected ``tokens`` marginal meets its target.

    Cells with no tokens or no target weight are dropped, and the targets of the remaining categories are
    normalized to sum to 1. The token budget is ``keep_share`` of their tokens. A category with fewer tokens
    than its target is fully sampled, with a warning, and its shortfall is redistributed in proportion to the
    other targets. Probabilities are capped at 1, and the category's other cells compensate. Conflicting
    targets are met as far as the last one allows, with a warning. A separate warning is logged if the
    weights have not converged after ``MAX_JOBS`` jobs.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    cells = _filter_eligible_cells(staged(cells.where(col("tokens") > 0)), targets)
    n_cells = max(cells.count(), 1)
    single_partition = n_cells <= CELLS_PER_TASK
    sweeps = min(max(CELLS_PER_TASK // n_cells, SWEEPS_PER_JOB[0]), SWEEPS_PER_JOB[1])
    cells = _with_token_targets(
        cells, targets, keep_share, single_partition
    ).withColumn("weight", lit(float(keep_share)))
    probability = least("weight", lit(1.0))
    # The gap and the change are both relative to the targets, so accuracy does not depend on sample size.
    min_target_tokens = array_min(array(*(f"goal_{name}" for name in targets)))
    relative_change = (
        col("tokens") * F.abs(probability - col("before")) / min_target_tokens
    )
    run_sweeps = _rake_in_single_row if single_partition else _rake_with_joins
    for _ in range(MAX_JOBS):
        cells = materialize(
            run_sweeps(cells.withColumn("before", probability), list(targets), sweeps)
        )
        gap, total_change = cells.agg(F.max("gap"), F.sum(relative_change)).first()
        if gap is None or gap < TOLERANCE:
            break
        if total_change < CONVERGENCE_THRESHOLD * min(gap, 1):
            logger.warning(
                "The mix cannot meet all targets together: a marginal is off by %.2f%%",
                100 * gap,
            )
            break
    else:
        logger.warning(
            "Raking has not converged in %d jobs: a marginal is still off by %.2f%%",
            MAX_JOBS,
            100 * gap,
        )
    return cells.select(*targets, "tokens", probability.alias("probability"))


def _expected_and_adjustable_tokens(
    tokens: Column, weight: Column
) -> tuple[Column, Column]:
    """Return a cell's expected tokens and the portion that can be scaled up, which is zero once fully sampled."""
    return tokens * least(weight, lit(1.0)), when(
        weight < 1, tokens * weight
    ).otherwise(0.0)


def _correction_factor(
    target_tokens: Column, expected: Column, flexible: Column
) -> Column:
    """Return the factor that scales a category toward its target, given its summed expected and adjustable tokens."""
    growth = 1 + try_divide(target_tokens - expected, flexible)
    return when(growth > 1, growth).otherwise(target_tokens / expected)


def _apply_correction(weight: Column, correction: Column) -> Column:
    return least(
        greatest(weight * correction, lit(SMALLEST_WEIGHT)), lit(LARGEST_WEIGHT)
    )


def _rake_with_joins(cells: DataFrame, names: list[str], sweeps: int) -> DataFrame:
    """Run the given number of sweeps, recording the last sweep's relative marginal error in ``gap``."""
    for _ in range(sweeps):
        cells = cells.withColumn("gap", lit(0.0))
        for name in names:
            target_tokens, (expected, adjustable) = col(
                f"goal_{name}"
            ), _expected_and_adjustable_tokens(col("tokens"), col("weight"))
            with_sums = _with_category_sums(
                cells, name, False, expected=expected, flexible=adjustable
            )
            weight = _apply_correction(
                col("weight"),
                _correction_factor(target_tokens, col("expected"), col("flexible")),
            )
            gap = greatest("gap", F.abs(col("expected") / target_tokens - 1))
            cells = with_sums.withColumns({"weight": weight, "gap": gap}).drop(
                "expected", "flexible"
            )
    return cells


def _rake_in_single_row(cells: DataFrame, names: list[str], sweeps: int) -> DataFrame:
    """Rake a small set of cells in a single array, so that each sweep is a loop iteration instead of a Spark job."""

    def fit_dimension(state: Column, name: str) -> Column:
        # In this ordering each category is a contiguous slice. Its correction is computed once, at its first cell.
        order = col(f"by_{name}")
        weights = state["weights"]

        def get_member_tokens(members: Column, component: int) -> Column:
            return transform(
                members,
                lambda index: _expected_and_adjustable_tokens(
                    col("cells")[index]["tokens"], weights[index]
                )[component],
            )

        def compute_category_update(cell: Column, index: Column) -> Column:
            members = F.slice(order, cell[f"first_{name}"], cell[f"size_{name}"])
            target_tokens = cell[f"goal_{name}"]
            token_sums = array(
                *(
                    array_sum(get_member_tokens(members, component))
                    for component in range(2)
                )
            )
            update = let(
                token_sums,
                lambda sums: array(
                    _correction_factor(target_tokens, sums[0], sums[1]),
                    sums[0] / target_tokens,
                ),
            )
            return when(order[cell[f"first_{name}"] - 1] == index, update)

        def apply_updates(updates: Column) -> Column:
            corrections = transform(
                "cells", lambda cell: updates[order[cell[f"first_{name}"] - 1]][0]
            )
            gap = greatest(
                state["gap"],
                array_max(transform(updates, lambda update: F.abs(update[1] - 1))),
            )
            return struct(
                zip_with(weights, corrections, _apply_correction).alias("weights"),
                gap.alias("gap"),
            )

        return let(transform("cells", compute_category_update), apply_updates)

    def run_sweep(state: Column, _: Column) -> Column:
        reset_state = state.withField("gap", lit(0.0))
        next_state = reduce(
            lambda acc, name: let(acc, lambda current: fit_dimension(current, name)),
            names,
            reset_state,
        )
        return when(state["gap"] < TOLERANCE, state).otherwise(next_state)

    index_cols = {"place": row_number().over(Window.orderBy(*names)) - 1}
    order_cols = []
    for name in names:
        index_cols[f"first_{name}"] = rank().over(Window.orderBy(name))
        index_cols[f"size_{name}"] = (
            count("*").over(Window.partitionBy(name)).cast("int")
        )
        order_cols.append(
            sort_array(collect_list(struct(f"first_{name}", "place")))["place"].alias(
                f"by_{name}"
            )
        )
    sorted_cells = sort_array(collect_list(struct(*index_cols, *cells.columns))).alias(
        "cells"
    )
    initial_state = struct(col("cells.weight").alias("weights"), lit(1.0).alias("gap"))

    def with_weights(final_state: Column) -> Column:
        weighted = zip_with(
            "cells",
            final_state["weights"],
            lambda cell, weight: cell.withField("weight", weight),
        )
        return transform(
            weighted, lambda cell: cell.withField("gap", final_state["gap"])
        )

    raked = let(
        aggregate(sequence(lit(1), lit(sweeps)), initial_state, run_sweep), with_weights
    )
    return (
        cells.coalesce(1)
        .withColumns(index_cols)
        .agg(sorted_cells, *order_cols)
        .select(inline(raked))
        .drop(*index_cols)
    )


def _with_category_sums(
    cells: DataFrame, name: str, single_partition: bool, **values: Column
) -> DataFrame:
    """Add per-category sums, without a shuffle if the cells fit in one partition and by pre-aggregating otherwise."""
    if single_partition:
        category_window = Window.partitionBy(name)
        return cells.coalesce(1).withColumns(
            {
                alias: F.sum(value).over(category_window)
                for alias, value in values.items()
            }
        )
    return with_group_aggregates(
        staged(cells),
        [name],
        **{alias: F.sum(value) for alias, value in values.items()},
    )


def _filter_eligible_cells(
    cells: DataFrame, targets: Mapping[str, Target]
) -> DataFrame:
    for name, target in targets.items():
        if isinstance(target, Mapping):
            eligible = cells.where(_lookup_weight(name, target) > 0)
            if eligible.isEmpty() and not cells.isEmpty():
                raise ValueError(
                    f"No text is left in any category that the weights of {name} ask for"
                )
            cells = eligible
    return cells


def _with_token_targets(
    cells: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    single_partition: bool,
) -> DataFrame:
    """Add a ``goal_NAME`` column per dimension with the target token count of the cell's category."""
    available = {name: col(f"held_{name}") for name in targets}
    target_weights = {}
    for name, target in targets.items():
        cells = _with_category_sums(
            cells, name, single_partition, **{f"held_{name}": col("tokens")}
        )
        target_weights[name] = (
            _lookup_weight(name, target)
            if isinstance(target, Mapping)
            else F.pow(available[name], float(target))
        )
    cells = materialize(cells)
    budget = keep_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    return cells.withColumns(
        {
            f"goal_{name}": _allocate_budget(
                cells, name, available[name], target_weights[name], budget
            )
            for name in targets
        }
    )


def _allocate_budget(
    cells: DataFrame, name: str, available: Column, target_weight: Column, budget: float
) -> Column:
    """Allocate the budget across one dimension's categories by ``target_weight``, capped at ``available`` tokens.

    Uses water-filling: the tokens per unit of weight rise as categories are exhausted, until no more run out.
    """
    rate = 0.0
    prev_exhausted_count = None
    cell_share = col("tokens") / available
    while True:
        is_exhausted = available < target_weight * rate
        totals = cells.agg(
            count_if(is_exhausted).alias("full_cells"),
            F.sum(when(is_exhausted, col("tokens")).otherwise(0)).alias("taken"),
            F.sum(when(~is_exhausted, target_weight * cell_share)).alias("wanted"),
            F.sum(when(is_exhausted, cell_share)).alias("categories"),
            F.sum(
                when(is_exhausted, (target_weight * rate - available) * cell_share)
            ).alias("shortfall"),
            max_by(name, target_weight * rate - available).alias("shortest"),
        ).first()
        if totals.full_cells and not prev_exhausted_count and round(totals.shortfall):
            logger.warning(
                "Categories of %s that hold less than their target are taken whole: %d, short by %d tokens, %r most",
                name,
                round(totals.categories),
                round(totals.shortfall),
                totals.shortest,
            )
        if totals.full_cells == prev_exhausted_count or not totals.wanted:
            return least(available, target_weight * rate)
        rate = max(rate, (budget - totals.taken) / totals.wanted)
        prev_exhausted_count = totals.full_cells


def _lookup_weight(name: str, weights: Mapping[str | None, float]) -> Column:
    cases = (
        when(col(name).eqNullSafe(category), float(weight))
        for category, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))
