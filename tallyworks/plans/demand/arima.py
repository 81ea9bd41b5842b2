"""Per-series ARIMA fitting, forecasts and diagnostics, with a fixed or automatically selected order.

Each fit is one compact row: the order, the parameters, the last training date (``origin``) and the model ``state``
on that date. All other outputs are derived from that row and the series without running Python or repeating the
search, so fits can be stored once and reused across jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, size, sqrt, struct, zip_with

from tallyworks.functions.arma import Arima
from tallyworks.functions.arrays import array_mean, let
from tallyworks.models.arima import arima
from tallyworks.plans.demand.diagnostics import with_residual_checks
from tallyworks.plans.demand.histories import (
    Histories,
    Split,
    forecast_at_step,
    explode_holdout_days,
)
from tallyworks.plans.demand.order_search import OrderSearch, with_information_criteria
from tallyworks.plans.demand.settings import ARIMA_ORDER, MAX_SEARCH_ORDER
from tallyworks.sources.tables import write_table
from tallyworks.sources.versions import VersionedTable

Order = tuple[int, int, int]


def model_from_fit() -> Arima:
    """Build an ``Arima`` model from the columns of a fit row."""
    return Arima(*map(col, ("d", "fitted_mean", "ar_coefficients", "ma_coefficients")))


def fit_arima(histories: Histories, order: Order = ARIMA_ORDER) -> DataFrame:
    """Return one row per successfully fitted series with its parameters, residuals, test values and forecasts."""
    split_df = histories.split_by_fraction().varying().rows
    fitted_df = split_df.withColumns(
        {"fit": arima(col("train"), order), **dict(zip("pdq", map(lit, order)))}
    )
    fits_df = fitted_df.select(
        *histories.keys, "n_train", "origin", "p", "d", "q", "fit.*", "train", "test"
    )
    return (
        fits_df.dropna(subset="log_likelihood")
        .withColumn("residuals", _residuals())
        .withColumn(
            "state", model_from_fit().state_after(col("train"), col("residuals"))
        )
        .withColumn("forecast", _forecast())
        .drop("train")
    )


def arima_holdout(
    histories: Histories, output_dir: str, order: Order = ARIMA_ORDER
) -> DataFrame:
    """Write the fits to ``arima_fits`` and return each test day's forecast with per-series error metrics."""
    fits_df = write_table(
        fit_arima(histories, order).drop("residuals"), output_dir, "arima_fits"
    )
    return _score_test_days(fits_df).select(
        *histories.keys,
        "ds",
        "step",
        "actual",
        "forecast",
        "fitted_mean",
        "sigma2",
        "mae",
        "rmae"
    )


def arima_summary(histories: Histories, order: Order = ARIMA_ORDER) -> DataFrame:
    """Return the fitted parameters, information criteria and residual diagnostics for each series."""
    param_cols = [
        "fitted_mean",
        "sigma2",
        *(["ar_coefficients"] if order[0] else []),
        "ma_coefficients",
    ]
    fits_df = with_information_criteria(fit_arima(histories, order))
    return with_residual_checks(
        fits_df.select(
            *histories.keys,
            "n_train",
            *param_cols,
            "log_likelihood",
            "aic",
            "bic",
            "residuals"
        )
    )


def select_arima(
    split: Split, max_p: int = MAX_SEARCH_ORDER, max_q: int = MAX_SEARCH_ORDER
) -> DataFrame:
    """Select each series' lowest-AIC fit and compute ``state`` only for it. ``orders`` holds all log-likelihoods."""
    search = OrderSearch.of(split, max_p, max_q)
    best_fits_df = search.chosen().join(
        search.series.select(*split.keys, "origin", "train"), list(split.keys)
    )
    state = let(
        _residuals(),
        lambda residuals: model_from_fit().state_after(col("train"), residuals),
    )
    return best_fits_df.withColumn("state", state).drop("train")


def get_fit_store(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table for ``select_arima`` results. A failed search leaves the previous version active."""
    return VersionedTable(spark, output_dir, "chosen_arima_fits")


def search_orders(
    histories: Histories, max_p: int = MAX_SEARCH_ORDER, max_q: int = MAX_SEARCH_ORDER
) -> DataFrame:
    """Run an order search up to (``max_p``, ``max_q``) and return its ``list_candidate_orders`` output."""
    return list_candidate_orders(
        OrderSearch.of(histories.split_by_fraction(), max_p, max_q).chosen(),
        histories.keys,
    )


def list_candidate_orders(fits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series and candidate order. ``chosen`` flags the lowest AIC; failed fits have a null AIC."""
    candidates_df = fits_df.select(
        *keys, "d", "n_train", struct("p", "q").alias("best"), inline("orders")
    )
    scored_df = with_information_criteria(candidates_df).withColumn(
        "chosen", struct("p", "q") == col("best")
    )
    return scored_df.select(
        *keys, "p", "q", "d", "n_train", "n_params", "log_likelihood", "aic", "chosen"
    )


def selected_forecasts(fits_df: DataFrame, histories: Histories) -> DataFrame:
    """Return the forecast for each day after a fit's training period, with per-series error metrics."""
    return _score_test_days(
        histories.split_like(fits_df).rows.withColumn("forecast", _forecast())
    ).select(
        *histories.keys,
        "ds",
        "step",
        "p",
        "d",
        "q",
        "log_likelihood",
        "actual",
        "forecast",
        "mae",
        "rmae"
    )


def selected_summary(fits_df: DataFrame, histories: Histories) -> DataFrame:
    """Return the coefficients, information criteria and in-sample residual diagnostics for each fit."""
    size_cols = ["p", "d", "q", "n_train", "n_obs", "n_params"]
    param_cols = ["fitted_mean", "sigma2", "ar_coefficients", "ma_coefficients"]
    scored_df = with_information_criteria(
        histories.split_like(fits_df).rows
    ).withColumn("residuals", _residuals())
    return with_residual_checks(
        scored_df.select(
            *histories.keys,
            *size_cols,
            *param_cols,
            "log_likelihood",
            "aic",
            "bic",
            "residuals"
        )
    )


def _residuals() -> Column:
    return model_from_fit().residuals(col("train"))


def _forecast() -> Column:
    return model_from_fit().forecast(col("state"), size("test"))


def _score_test_days(fits_df: DataFrame) -> DataFrame:
    mae = array_mean(
        zip_with("test", "forecast", lambda actual, forecast: F.abs(actual - forecast))
    )
    holdout_df = explode_holdout_days(fits_df.withColumn("mae", mae)).dropna(
        subset="step"
    )
    return holdout_df.withColumns(
        {"forecast": forecast_at_step("forecast"), "rmae": sqrt("mae")}
    )
