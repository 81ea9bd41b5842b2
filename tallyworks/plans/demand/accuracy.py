"""Forecast error metrics, as aggregate expressions over ``actual`` and a forecast column."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, least, sqrt, try_divide, when


def error_metrics(forecast: Column) -> dict[str, Column]:
    """Return aggregates for the mean absolute error, its square root, and two MAPE variants.

    ``mape`` is relative to the actual value and ``mape_f`` to the forecast. Each skips rows where
    its denominator is 0.
    """
    actual = col("actual")
    abs_error = F.abs(actual - forecast)
    return {
        "mae": avg(abs_error),
        "rmae": sqrt(avg(abs_error)),
        "mape": 100 * avg(try_divide(abs_error, F.abs(actual))),
        "mape_f": 100 * avg(try_divide(abs_error, F.abs(forecast))),
    }


def best_model(errors: Mapping[str, Column]) -> Column:
    """Return the name of the model with the lowest error (the first on ties), or null if all errors are null."""
    min_error = least(*errors.values())
    return coalesce(*(when(error == min_error, name) for name, error in errors.items()))
