"""Evaluate a fitted ARIMA model on a time series stored in an array column.

For the differenced, mean-centred series x: x(t) = sum of ar(i) x(t - i) + sum of ma(j) e(t - j) + e(t).
Values and errors before the start of the series are treated as 0.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    concat,
    get,
    lit,
    nvl,
    size,
    struct,
    transform,
    zip_with,
)

from tallyworks.functions.arrays import array_sum, array_diff, array_tail, let


class Arima(NamedTuple):
    """Model parameter columns: differencing order, mean, and AR and MA coefficients in lag order."""

    d: Column
    mean: Column
    ar: Column
    ma: Column

    def residuals(self, values: Column) -> Column:
        """Return the one-step-ahead errors of a series, excluding the first ``d`` days lost to differencing."""
        return self._errors(values, lit(0), array().cast("array<double>"))

    def state_after(self, values: Column, residuals: Column) -> Column:
        """Return the trailing ``values`` and ``errors`` needed to continue the recursion after a series."""
        return struct(
            array_tail(values, size(self.ar) + self.d).alias("values"),
            array_tail(residuals, size(self.ma)).alias("errors"),
        )

    def later_errors(self, state: Column, new_values: Column) -> Column:
        """Return the one-step-ahead errors of ``new_values``, continuing from ``state``."""
        return self._errors(
            concat(state["values"], new_values), size(self.ar), state["errors"]
        )

    def forecast(self, state: Column, steps: Column) -> Column:
        """Forecast ``steps`` values from ``state``, assuming future errors are zero."""

        def compute_forecast(inputs: Column) -> Column:
            values = inputs["state"]["values"]
            errors = inputs["state"]["errors"]

            def append_forecast(series: Column, _: Column) -> Column:
                ma_term = _lagged_sum(
                    self.ma, errors, size(errors) + size(series) - size(values)
                )
                return concat(
                    series,
                    array(
                        _lagged_sum(inputs["weights"], series, size(series)) + ma_term
                    ),
                )

            series = aggregate(
                _zero_array(steps),
                transform(values, lambda value: value - self.mean),
                append_forecast,
            )
            return transform(
                F.slice(series, size(values) + 1, steps),
                lambda value: value + self.mean,
            )

        return let(
            struct(state.alias("state"), self._on_levels().alias("weights")),
            compute_forecast,
        )

    def _on_levels(self) -> Column:
        """Return the AR weights for the undifferenced series by multiplying in the differencing operator."""

        def apply_difference(weights: Column, _: Column) -> Column:
            return zip_with(
                array_append(weights, 0.0),
                array_prepend(weights, -1.0),
                lambda curr, prev: curr - prev,
            )

        return aggregate(_zero_array(self.d), self.ar, apply_difference)

    def _errors(self, values: Column, offset: Column, prior_errors: Column) -> Column:
        """Return the errors of x from index ``offset`` onwards, seeding the recursion with ``prior_errors``."""

        def compute_errors(x: Column) -> Column:
            def append_error(errors: Column, value: Column) -> Column:
                t = offset + size(errors) - size(prior_errors)
                predicted = _lagged_sum(self.ar, x, t) + _lagged_sum(
                    self.ma, errors, size(errors)
                )
                return concat(errors, array(value - predicted))

            errors = aggregate(
                F.slice(x, offset + 1, size(x)), prior_errors, append_error
            )
            return F.slice(errors, size(prior_errors) + 1, size(x))

        differenced = aggregate(
            _zero_array(self.d), values, lambda series, _: array_diff(series)
        )
        return let(
            transform(differenced, lambda value: value - self.mean), compute_errors
        )


def _lagged_sum(weights: Column, values: Column, t: Column) -> Column:
    return array_sum(
        transform(
            weights,
            lambda weight, lag: weight * nvl(get(values, t - 1 - lag), lit(0.0)),
        )
    )


def _zero_array(count: Column) -> Column:
    return array_repeat(lit(0), count)
