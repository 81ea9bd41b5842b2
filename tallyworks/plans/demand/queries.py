"""Demand forecasting jobs that read ``daily_sales`` from a data directory.

Jobs that persist tables write them to ``output_dir``, which defaults to a new directory in shared storage. Jobs that
search ARIMA orders save the selected fits there; set ``stored_fits`` to reuse them and skip the search.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import series
from tallyworks.plans.demand import (
    arima,
    backtest,
    baselines,
    diagnostics,
    monitor,
    sales,
    smoothing,
)
from tallyworks.plans.demand.histories import Histories
from tallyworks.plans.demand.settings import (
    ARIMA_ORDER,
    CORRELATION_LAGS,
    DRIFT_THRESHOLD,
    HORIZON,
    ROLLING_WINDOW,
    SEASON,
    SKIPPED_DAYS,
    TRAIN_FRACTION,
    ANOMALY_THRESHOLD,
)
from tallyworks.plans.demand.study import run_demand_study
from tallyworks.runtime import materialize, resolve_output_dir
from tallyworks.sources.tables import read_table, write_table

BY_SUBCATEGORY = ("subcategory",)
STOCK_DAY = date(2024, 11, 30)


def demand_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full demand study, persist its results and return a summary per subcategory."""
    return run_demand_study(
        _read_sales(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def demand_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    holdout: int = HORIZON,
    season: int = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Return holdout errors for five models per subcategory and persist their forecasts."""
    return backtest.compare_models(
        _load_subcategory_histories(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        holdout,
        season,
    )


def demand_forecast_ahead(
    spark: SparkSession,
    data_dir: str,
    steps: int = HORIZON,
    season: int = SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each subcategory's future demand with the best model from its backtest."""
    return backtest.forecast_with_best_models(
        _load_subcategory_histories(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        steps,
        season,
    )


def demand_arima_holdout(
    spark: SparkSession,
    data_dir: str,
    order: arima.Order = ARIMA_ORDER,
    output_dir: str | None = None,
) -> DataFrame:
    """Return ARIMA forecasts and errors for the last 10% of each subcategory's series and persist the parameters."""
    return arima.arima_holdout(
        _load_subcategory_histories(spark, data_dir),
        resolve_output_dir(spark, output_dir),
        order,
    )


def sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net units, revenue at both prices, commission and ISO week per product and day."""
    return sales.build_sales_features(_read_sales(spark, data_dir))


def seasonal_expected_demand(
    spark: SparkSession,
    data_dir: str,
    base: float = sales.BASE_ORDERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate orders per product and day from the subcategory's monthly profile.

    The profile is written first so that Spark knows its size and can broadcast it when small, avoiding a sales shuffle.
    """
    sales_df = _read_sales(spark, data_dir)
    profile = write_table(
        sales.monthly_profile(sales_df),
        resolve_output_dir(spark, output_dir),
        "monthly_profile",
    )
    return sales.expected_orders(sales_df, profile, base)


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily book stock, floored at zero."""
    return sales.book_stock(_read_sales(spark, data_dir))


def sku_stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = STOCK_DAY
) -> DataFrame:
    """Compute days of cover and unit shortfall per product from closing stock and recent demand."""
    return sales.stock_cover(_read_sales(spark, data_dir), as_of)


def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of net units for each subcategory."""
    return series.fill_missing_days(
        sales.aggregate_daily_by_group(_read_sales(spark, data_dir), *BY_SUBCATEGORY),
        BY_SUBCATEGORY,
    )


def series_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first differences of each demand series and reconstruct the levels from them."""
    return series.undifference(
        series.difference(_load_demand_series(spark, data_dir), BY_SUBCATEGORY),
        BY_SUBCATEGORY,
    )


def series_rolling_mean(
    spark: SparkSession, data_dir: str, days: int = ROLLING_WINDOW
) -> DataFrame:
    """Compute the trailing mean of each demand series."""
    return series.rolling_mean(
        _load_demand_series(spark, data_dir), BY_SUBCATEGORY, days
    )


def series_splits(
    spark: SparkSession, data_dir: str, holdout: int = HORIZON
) -> DataFrame:
    """Label the train and test days of each series under both a fractional split and a fixed holdout."""
    return series.with_split_roles(
        _load_demand_series(spark, data_dir),
        BY_SUBCATEGORY,
        TRAIN_FRACTION,
        SKIPPED_DAYS,
        holdout,
    )


def series_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each demand series."""
    return diagnostics.check_stationarity(_load_subcategory_histories(spark, data_dir))


def series_acf(
    spark: SparkSession, data_dir: str, lags: int = CORRELATION_LAGS
) -> DataFrame:
    """Compute the autocorrelation of each differenced demand series."""
    return diagnostics.autocorrelation(
        _load_subcategory_histories(spark, data_dir), lags
    )


def series_pacf(
    spark: SparkSession, data_dir: str, lags: int = CORRELATION_LAGS
) -> DataFrame:
    """Compute the partial autocorrelation of each differenced demand series."""
    return diagnostics.partial_autocorrelation(
        _load_subcategory_histories(spark, data_dir), lags
    )


def forecast_baselines(
    spark: SparkSession, data_dir: str, steps: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Forecast each product's future demand with the naive, recent-mean and seasonal naive baselines."""
    return baselines.baseline_forecasts(
        _load_product_histories(spark, data_dir), steps, season
    )


def sku_baseline_backtest(
    spark: SparkSession, data_dir: str, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Score the three baselines on each product's holdout and flag the best one."""
    return baselines.backtest_baselines(
        _load_product_histories(spark, data_dir), holdout, season
    )


def forecast_differenced_ar(
    spark: SparkSession, data_dir: str, steps: int = HORIZON
) -> DataFrame:
    """Forecast each product's future demand with ARIMA(1,1,0)."""
    return baselines.differenced_autoregression(
        _load_product_histories(spark, data_dir), steps
    )


def holt_winters_fixed(
    spark: SparkSession,
    data_dir: str,
    rates: tuple[float, float, float] = smoothing.FIXED_RATES,
) -> DataFrame:
    """Forecast each subcategory's holdout using Holt-Winters with fixed alpha, beta and gamma."""
    return smoothing.holt_winters_forecasts(
        _load_subcategory_histories(spark, data_dir), fixed=rates
    ).drop(*smoothing.RATE_COLUMNS)


def forecast_holt_winters(
    spark: SparkSession, data_dir: str, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Forecast each subcategory's holdout using Holt-Winters with smoothing parameters fitted by least squares."""
    return smoothing.holt_winters_forecasts(
        _load_subcategory_histories(spark, data_dir), holdout, season
    )


def forecast_ets_intervals(
    spark: SparkSession, data_dir: str, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Forecast each subcategory's holdout with 95% prediction intervals."""
    return smoothing.prediction_intervals(
        _load_subcategory_histories(spark, data_dir), holdout, season
    )


def smoothing_diagnostics(
    spark: SparkSession, data_dir: str, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Return smoothing parameters, information criteria and residual checks for each subcategory's state-space fit."""
    return smoothing.state_space_summary(
        _load_subcategory_histories(spark, data_dir), holdout, season
    )


def forecast_auto_ets(
    spark: SparkSession, data_dir: str, holdout: int = HORIZON
) -> DataFrame:
    """Fit all non-seasonal smoothing models per subcategory and flag the best one by BIC."""
    return smoothing.select_smoothing_models(
        _load_subcategory_histories(spark, data_dir), holdout
    )


def arima_order_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_fits: bool = False,
) -> DataFrame:
    """Return all low-order ARIMA candidates per subcategory and flag the best one by AIC.

    Without an ``output_dir`` the selected fits could not be retrieved later, so they are not finalised or persisted.
    """
    if output_dir is None and not stored_fits:
        return arima.search_orders(_load_subcategory_histories(spark, data_dir))
    fits, _ = _load_or_select_fits(spark, data_dir, output_dir, stored_fits)
    return arima.list_candidate_orders(fits, BY_SUBCATEGORY)


def forecast_selected_arima(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_fits: bool = False,
) -> DataFrame:
    """Return test-set forecasts and errors for each subcategory using its selected ARIMA order."""
    return arima.selected_forecasts(
        *_load_or_select_fits(spark, data_dir, output_dir, stored_fits)
    )


def selected_arima_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_fits: bool = False,
) -> DataFrame:
    """Return coefficients, information criteria and residual checks for each subcategory's selected ARIMA order."""
    return arima.selected_summary(
        *_load_or_select_fits(spark, data_dir, output_dir, stored_fits)
    )


def demand_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_fits: bool = False,
    unusual_above: float = ANOMALY_THRESHOLD,
    drift_above: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Detect anomalies and model drift by scoring post-training days against each subcategory's stored ARIMA fit."""
    fits, histories = _load_or_select_fits(spark, data_dir, output_dir, stored_fits)
    return monitor.monitor_forecast_errors(fits, histories, unusual_above, drift_above)


def demand_forecast_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stored_fits: bool = False,
    drift_above: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Rerun the ARIMA order search only for subcategories with a drifted or missing fit, then persist all fits."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    _, histories = _load_or_select_fits(spark, data_dir, resolved_dir, stored_fits)
    return monitor.refit_drifted(
        arima.get_fit_store(spark, resolved_dir), histories, drift_above
    )


def arima_diagnostics(
    spark: SparkSession, data_dir: str, order: arima.Order = ARIMA_ORDER
) -> DataFrame:
    """Return parameters, information criteria and residual checks for each subcategory's ARIMA fit."""
    return arima.arima_summary(_load_subcategory_histories(spark, data_dir), order)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales")


def _load_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_series(spark, data_dir).drop("product_count")


def _load_subcategory_histories(spark: SparkSession, data_dir: str) -> Histories:
    return Histories.for_fitting(
        sales.aggregate_daily_by_group(_read_sales(spark, data_dir), *BY_SUBCATEGORY),
        BY_SUBCATEGORY,
    )


def _load_or_select_fits(
    spark: SparkSession, data_dir: str, output_dir: str | None, stored_fits: bool
) -> tuple[DataFrame, Histories]:
    """Return the stored fits and histories, searching orders first unless ``stored_fits``. Sales are scanned once."""
    histories = _load_subcategory_histories(spark, data_dir)
    store = arima.get_fit_store(spark, resolve_output_dir(spark, output_dir))
    if stored_fits:
        return store.read(), histories
    histories = Histories(materialize(histories.rows), histories.keys)
    return (
        store.read(store.publish(arima.select_arima(histories.split_by_fraction()))),
        histories,
    )


def _load_product_histories(spark: SparkSession, data_dir: str) -> Histories:
    return Histories.of(
        sales.aggregate_daily_by_product(_read_sales(spark, data_dir)), ["sku"]
    )
