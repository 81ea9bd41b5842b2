"""Ratios, binning and number formatting."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    expr,
    floor,
    format_number,
    format_string,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, IntegralType

NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\s*\z"


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a decimal string. Return null if it is invalid, or fractional when ``data_type`` is integral."""
    if not isinstance(data_type, IntegralType):
        return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))
    number = text.try_cast("decimal(38,18)")
    return when(
        text.rlike(NUMBER_PATTERN), when(number % 1 == 0, number.try_cast(data_type))
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null when the denominator is 0.

    Monetary values are cast first because dividing high-precision decimals keeps only six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, treating nulls as 0.

    Terms are added pairwise because chaining hundreds of additions makes the expression tree too deep.
    """
    terms = [
        f"coalesce(`{name}`, 0) * {float(weight)!r}D"
        for name, weight in weights.items()
    ] or ["0D"]
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return expr(terms[0])


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def floor_bin(value: Column, width: int | float) -> Column:
    """Return the lower edge of the fixed-width bin containing a finite value."""
    return floor(finite(value) / width) * width


def round_significant(value: Column, digits: int) -> Column:
    """Round to significant digits so that very small numbers can be compared without floating-point noise."""
    return when(
        value.isNotNull(), format_string(f"%.{digits - 1}e", value).try_cast("double")
    )


def format_percent(share: Column) -> Column:
    """Format a fraction as a percentage, e.g. 0.1234 as ``12.3%``."""
    sign, magnitude = _sign_and_magnitude(share * 100, places=1)
    return concat(sign, magnitude.cast("string"), lit("%"))


def format_whole(value: Column) -> Column:
    """Format a value as an integer with thousands separators, e.g. 12345.6 as ``12,346``."""
    sign, magnitude = _sign_and_magnitude(value, places=0)
    return concat(sign, format_number(magnitude, 0))


def _sign_and_magnitude(value: Column, places: int) -> tuple[Column, Column]:
    # Cast to seven decimal places to remove floating-point noise from means before rounding half to even.
    decimal_value = value.try_cast("decimal(37,7)")
    return when(decimal_value < 0, "-").otherwise(""), bround(
        F.abs(decimal_value), places
    )
