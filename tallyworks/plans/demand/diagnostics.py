"""Unit-root tests, autocorrelation and residual diagnostics for demand series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    log,
    posexplode_outer,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from tallyworks.functions.arrays import (
    array_mean,
    autocorrelations,
    mean_centre,
    array_diff,
    dot,
    partial_autocorrelations,
    has_variation,
)
from tallyworks.functions.distributions import dickey_fuller_p_value
from tallyworks.models.unit_root import dickey_fuller
from tallyworks.plans.demand.histories import Histories
from tallyworks.plans.demand.settings import CORRELATION_LAGS, ADF_CRITICAL_VALUE

CONFIDENCE_Z_SCORE = 1.96


def check_stationarity(histories: Histories) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series. Results are null for series that cannot be tested."""
    statistic = col("test.statistic")
    return histories.rows.withColumn("test", dickey_fuller(col("values"))).select(
        *histories.keys,
        col("n").cast("bigint"),
        "test.*",
        (statistic < ADF_CRITICAL_VALUE).alias("stationary"),
        dickey_fuller_p_value(statistic).alias("p_value"),
    )


def autocorrelation(histories: Histories, lags: int = CORRELATION_LAGS) -> DataFrame:
    """Compute the ACF of each series' first differences, with Bartlett's 95% confidence bands."""
    acf_df = _explode_by_lag(
        _differenced_correlations(histories, lags), col("correlations"), "acf"
    )
    lower_lag_acf = F.slice("correlations", 1, col("lag_days") - 1)
    return _with_confidence_band(
        acf_df,
        histories,
        "acf",
        (1 + 2 * dot(lower_lag_acf, lower_lag_acf)) / col("changes"),
    )


def partial_autocorrelation(
    histories: Histories, lags: int = CORRELATION_LAGS
) -> DataFrame:
    """Compute the PACF of each series' first differences, with the 95% white-noise confidence band."""
    pacf_df = _explode_by_lag(
        _differenced_correlations(histories, lags),
        partial_autocorrelations(col("correlations")),
        "pacf",
    )
    return _with_confidence_band(pacf_df, histories, "pacf", 1 / col("changes"))


def information_criteria(
    log_likelihood: Column, n_params: Column, n_obs: Column
) -> dict[str, Column]:
    """Return the ``aic`` and ``bic`` of a model fitted to ``n_obs`` observations."""
    return {
        "aic": 2 * n_params - 2 * log_likelihood,
        "bic": n_params * log(n_obs) - 2 * log_likelihood,
    }


def with_residual_checks(fits_df: DataFrame, lags: int = CORRELATION_LAGS) -> DataFrame:
    """Add the mean, skewness, excess kurtosis, Jarque-Bera statistic and ACF of each row's ``residuals``.

    All but the mean are null for constant residuals.
    """

    def central_moment(order: int) -> Column:
        return array_mean(transform("_deviations", lambda deviation: deviation**order))

    skewness = col("skewness")
    kurtosis = col("excess_kurtosis")
    residual_stats = {
        "residual_mean": array_mean(col("residuals")),
        "skewness": try_divide(central_moment(3), central_moment(2) ** 1.5),
        "excess_kurtosis": try_divide(central_moment(4), central_moment(2) ** 2) - 3,
    }
    return (
        fits_df.withColumn(
            "_deviations",
            when(has_variation(col("residuals")), mean_centre(col("residuals"))),
        )
        .withColumns(residual_stats)
        .withColumn(
            "jarque_bera", size("residuals") / 6 * (skewness**2 + kurtosis**2 / 4)
        )
        .withColumn("residual_acf", autocorrelations(col("_deviations"), lags))
        .drop("_deviations")
    )


def _differenced_correlations(histories: Histories, lags: int) -> DataFrame:
    """Compute the ACF of first differences (null if constant) for series with at least ``2 * (lags + 1)`` of them."""
    return (
        histories.rows.withColumn("changes", col("n") - 1)
        .where(col("changes") >= 2 * (lags + 1))
        .withColumn("steps", array_diff(col("values")))
        .withColumn("deviations", mean_centre(col("steps")))
        .select(
            *histories.keys,
            "changes",
            autocorrelations(col("deviations"), lags).alias("correlations"),
        )
    )


def _explode_by_lag(series_df: DataFrame, values: Column, output_col: str) -> DataFrame:
    # With a non-outer explode, the optimiser adds a non-empty filter that would evaluate the array twice.
    exploded_df = series_df.select(
        "*", posexplode_outer(values).alias("lag_days", output_col)
    ).dropna(subset=output_col)
    return exploded_df.withColumn("lag_days", col("lag_days") + 1)


def _with_confidence_band(
    df: DataFrame, histories: Histories, value_col: str, variance: Column
) -> DataFrame:
    bands_df = df.select(
        *histories.keys,
        "lag_days",
        value_col,
        (CONFIDENCE_Z_SCORE * sqrt(variance)).alias("band"),
    )
    return bands_df.withColumn("significant", F.abs(value_col) > col("band"))
