"""Comparison of measures between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallyworks.functions.aggregates import REAL
from tallyworks.operators.joins import join_null_safe

# Allow for half a kopeck (absolute) and floating-point error from summation order (relative).
ABSOLUTE_TOLERANCE = 0.005
RELATIVE_TOLERANCE = 1e-9


def diff_measures(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    abs_tol: float = ABSOLUTE_TOLERANCE,
    rel_tol: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Return one row per key and changed ``measure``, with its ``change_type``, ``old_value`` and ``new_value``.

    Both inputs must have one row per key; null keys match. A measure has changed if it differs by more than both
    ``abs_tol`` and ``rel_tol`` times the larger magnitude; missing values count as 0. Rows are joined before
    unpivoting, so each key is shuffled once and only changed measures become rows.
    """

    def build_measure_diff(name: str) -> Column:
        old_value, new_value = (
            coalesce(col(side)[name], lit(0)) for side in ("_old", "_new")
        )
        # Subtract before casting to double so that monetary differences are exact.
        abs_diff = F.abs(new_value - old_value).cast(REAL)
        magnitude = greatest(F.abs(old_value), F.abs(new_value)).cast(REAL)
        values = (
            col(f"_{side}")[name].cast(REAL).alias(f"{side}_value")
            for side in ("old", "new")
        )
        return when(
            (abs_diff > abs_tol) & (abs_diff > rel_tol * magnitude),
            struct(lit(name).alias("measure"), *values),
        )

    join_inputs = (
        df.select(*keys, struct(*measures).alias(side))
        for side, df in (("_old", old_df), ("_new", new_df))
    )
    change_type = (
        when(col("_old").isNull(), "added")
        .when(col("_new").isNull(), "removed")
        .otherwise("changed")
    )
    changed_measures = inline(array_compact(array(*map(build_measure_diff, measures))))
    changes_df = join_null_safe(*join_inputs, keys, "full").select(
        *keys, change_type.alias("change_type"), changed_measures
    )
    return changes_df.select(*keys, "measure", "change_type", "old_value", "new_value")
