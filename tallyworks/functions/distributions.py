"""Tail probabilities, computed with the Commons Math library that ships with Spark."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, when

MIN_P_VALUE = 1e-300

# MacKinnon (1994) approximation for a unit-root test with a constant: its valid range, the cutoff
# between the two polynomials, and their coefficients in ascending powers.
DICKEY_FULLER_RANGE = (-18.83, 2.74)
DICKEY_FULLER_CUTOFF = -1.61
DICKEY_FULLER_LOWER_COEFFS = (2.1659, 1.4412, 0.038269)
DICKEY_FULLER_UPPER_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)


def student_t_two_sided(statistic: Column, dof: Column) -> Column:
    """Return P(|T| >= |statistic|) for Student's t. The degrees of freedom may be fractional."""
    x = dof / (dof + statistic * statistic)
    return _flush_to_zero(
        _call_special_function("Beta", "regularizedBeta", x, dof / 2, lit(0.5))
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X >= statistic) for the chi-square distribution."""
    return _flush_to_zero(
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def normal_cdf(z: Column) -> Column:
    return _call_special_function("Erf", "erfc", -z / math.sqrt(2)) / 2


def dickey_fuller_p_value(statistic: Column) -> Column:
    """Return the asymptotic p-value of a Dickey-Fuller statistic from a regression with a constant."""
    min_stat, max_stat = DICKEY_FULLER_RANGE
    z = when(
        statistic <= DICKEY_FULLER_CUTOFF,
        _evaluate_polynomial(DICKEY_FULLER_LOWER_COEFFS, statistic),
    ).otherwise(_evaluate_polynomial(DICKEY_FULLER_UPPER_COEFFS, statistic))
    return (
        when(statistic < min_stat, 0.0)
        .when(statistic > max_stat, 1.0)
        .otherwise(normal_cdf(z))
    )


def _call_special_function(java_class: str, method: str, *args: Column) -> Column:
    call = java_method(
        lit(f"org.apache.commons.math3.special.{java_class}"),
        lit(method),
        *(arg.cast("double") for arg in args),
    )
    return when(reduce(and_, (arg.isNotNull() for arg in args)), call.cast("double"))


def _flush_to_zero(probability: Column) -> Column:
    return when(probability < MIN_P_VALUE, 0.0).otherwise(probability)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient, reversed(coefficients), lit(0.0)
    )
