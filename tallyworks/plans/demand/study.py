"""End-to-end demand study pipeline, from daily sales to persisted result tables."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from tallyworks.operators.series import fill_missing_days
from tallyworks.plans.demand import arima, backtest, diagnostics, sales, smoothing
from tallyworks.plans.demand.histories import Histories
from tallyworks.plans.demand.settings import HORIZON, MIN_TRAINING_DAYS
from tallyworks.runtime import run_concurrently
from tallyworks.sources.tables import write_table


def run_demand_study(
    daily_sales: DataFrame, output_dir: str, key: str = "subcategory"
) -> DataFrame:
    """Write one table per result, overwriting any previous run, and return a summary per series.

    Sales are aggregated into series once; all tests and models read that much smaller table.
    """
    series = write_table(
        fill_missing_days(sales.aggregate_daily_by_group(daily_sales, key), [key]),
        output_dir,
        "demand_series",
    )
    histories = Histories.for_fitting(series, [key])

    def search_orders() -> DataFrame:
        store = arima.get_fit_store(series.sparkSession, output_dir)
        return arima.list_candidate_orders(
            store.read(
                store.publish(arima.select_arima(histories.split_by_fraction()))
            ),
            [key],
        )

    jobs = {
        "arima_order_selection": search_orders,
        "demand_forecast_backtest": lambda: backtest.compare_models(
            histories, output_dir
        ),
        "demand_arima_holdout": lambda: arima.arima_holdout(histories, output_dir),
        "forecast_ets_intervals": lambda: smoothing.prediction_intervals(histories),
        "series_stationarity": lambda: diagnostics.check_stationarity(histories),
        "series_acf": lambda: diagnostics.autocorrelation(histories),
        "series_pacf": lambda: diagnostics.partial_autocorrelation(histories),
        "sales_features": lambda: sales.build_sales_features(daily_sales),
    }

    def write_result(table_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return write_table(compute(), output_dir, table_name)

    results = run_concurrently(
        series.sparkSession, *(partial(write_result, *job) for job in jobs.items())
    )
    return _build_summary(series, dict(zip(jobs, results)), key)


def _build_summary(
    series: DataFrame, results: Mapping[str, DataFrame], key: str
) -> DataFrame:
    status = when(count("*") < MIN_TRAINING_DAYS + HORIZON, "short").when(
        F.min("y") == F.max("y"), "constant"
    )
    in_interval = (
        col("actual").between(col("lower_bound"), col("upper_bound")).cast("int")
    )
    summary_dfs = [
        series.groupBy(key).agg(
            count("*").alias("n"), status.otherwise("ok").alias("series_status")
        ),
        results["series_stationarity"].selectExpr(
            key, "statistic as adf_statistic", "stationary"
        ),
        results["arima_order_selection"]
        .where("chosen")
        .selectExpr(key, "p as arima_p", "d as arima_d", "q as arima_q"),
        results["demand_arima_holdout"]
        .where("step = 1")
        .selectExpr(key, "mae as arima_mae"),
        results["demand_forecast_backtest"].select(key, "best_model"),
        results["forecast_ets_intervals"]
        .groupBy(key)
        .agg(avg(in_interval).alias("interval_coverage")),
    ]
    return reduce(lambda acc, df: acc.join(df, key, "left"), summary_dfs)
