"""Arithmetic on a daily time series stored in an array column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    concat,
    greatest,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark might otherwise recompute it per use or per element."""
    return transform(array(value), body)[0]


def array_tail(values: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column) -> Column:
    return try_divide(array_sum(values), size(values))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def array_diff(values: Column) -> Column:
    """Return the first differences of an array."""
    count = greatest(size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 2, count),
        F.slice(values, 1, count),
        lambda curr, prev: curr - prev,
    )


def has_variation(values: Column) -> Column:
    """Check whether the array contains at least two distinct values."""
    return array_min(values) < array_max(values)


def mean_centre(values: Column) -> Column:
    """Subtract the array's mean from each element."""
    return zip_with(
        values,
        array_repeat(array_mean(values), size(values)),
        lambda value, mean: value - mean,
    )


def autocorrelations(deviations: Column, lags: int) -> Column:
    """Compute the ACF of centred values at lags 1 to ``lags``: sum of lagged products / sum of squares."""

    def sum_lagged_products(lag: Column) -> Column:
        num_pairs = greatest(size(deviations) - lag, lit(0))
        return dot(
            F.slice(deviations, lag + 1, num_pairs), F.slice(deviations, 1, num_pairs)
        )

    products = transform(sequence(lit(1), lit(lags)), sum_lagged_products)
    return zip_with(
        products, array_repeat(dot(deviations, deviations), lags), try_divide
    )


def partial_autocorrelations(acf: Column) -> Column:
    """Compute the PACF (the last Yule-Walker coefficient of each order) with the Durbin-Levinson recursion."""

    def add_lag(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        prev_acf = F.slice(acf, 1, size(weights))
        partial = try_divide(
            correlation - dot(weights, reverse(prev_acf)), 1 - dot(weights, prev_acf)
        )
        new_weights = zip_with(
            weights,
            reverse(weights),
            lambda weight, rev_weight: weight - partial * rev_weight,
        )
        return struct(
            concat(new_weights, array(partial)).alias("weights"),
            concat(state["partials"], array(partial)).alias("partials"),
        )

    empty_array = array().cast("array<double>")
    initial_state = struct(empty_array.alias("weights"), empty_array.alias("partials"))
    return aggregate(acf, initial_state, add_lag, lambda state: state["partials"])
