"""Aggregate expressions with the null handling that the reports rely on."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    covar_pop,
    expr,
    lit,
    nanvl,
    sqrt,
    try_divide,
    var_pop,
    when,
)

MONEY = "decimal(28,4)"
UNITS = "bigint"
REAL = "double"


def total(expression: str, data_type: str) -> Column:
    """Sum a SQL expression, returning 0 for empty or all-null input."""
    return expr(f"cast(coalesce(sum({expression}), 0) as {data_type})")


def sum_measures(
    measures: Iterable[str] | Mapping[str, str], data_type: str
) -> list[Column]:
    """Build a ``total`` per measure, given column names or a mapping of aliases to row-level SQL expressions."""
    expressions = (
        measures if isinstance(measures, Mapping) else {name: name for name in measures}
    )
    return [
        total(expression, data_type).alias(name)
        for name, expression in expressions.items()
    ]


def sum_typed_columns(column_types: Mapping[str, str]) -> list[Column]:
    """Build a ``total`` per column, keeping its name and casting to the given type."""
    return [
        total(name, data_type).alias(name) for name, data_type in column_types.items()
    ]


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs. Return null unless both columns vary."""
    x, y = _mask_incomplete_pairs(x, y)
    return _correlation(x, y, covar_pop(x, y), var_pop(x), var_pop(y))


def weighted_means(x: Column, y: Column, frequency: Column) -> Column:
    """Return the frequency-weighted means of ``x`` and ``y`` over non-null pairs, as an array."""
    x, y = _mask_incomplete_pairs(x, y)
    total_weight = F.sum(when(x.isNotNull(), frequency))
    return array(
        *(try_divide(F.sum(frequency * values), total_weight) for values in (x, y))
    )


def weighted_pearson(x: Column, y: Column, frequency: Column, means: Column) -> Column:
    """Compute ``pearson`` over a frequency table, where each row represents ``frequency`` observations.

    Values are centred on their group's ``weighted_means`` to avoid catastrophic cancellation in the sums of squares.
    """
    x, y = _mask_incomplete_pairs(x - means[0], y - means[1])
    total_weight = F.sum(when(x.isNotNull(), frequency))

    def co_moment(a: Column, b: Column) -> Column:
        return F.sum(frequency * a * b) - F.sum(frequency * a) * try_divide(
            F.sum(frequency * b), total_weight
        )

    return _correlation(x, y, co_moment(x, y), co_moment(x, x), co_moment(y, y))


def _mask_incomplete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    return when(y.isNotNull(), x.cast(REAL)), when(x.isNotNull(), y.cast(REAL))


def _correlation(
    x: Column, y: Column, covariance: Column, var_x: Column, var_y: Column
) -> Column:
    # Rounding error can give a constant column a tiny nonzero variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        both_vary, nanvl(try_divide(covariance, sqrt(var_x * var_y)), lit(None))
    )
