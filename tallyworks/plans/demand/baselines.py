"""Baseline forecasts that need no parameter search: naive, recent mean, seasonal naive and ARIMA(1,1,0).

All are native column expressions, cheap enough to run for every product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    element_at,
    flatten,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tallyworks.functions.arrays import array_mean, array_diff, dot, array_tail
from tallyworks.plans.demand.accuracy import best_model, error_metrics
from tallyworks.plans.demand.histories import (
    Histories,
    forecast_at_step,
    explode_future_days,
    explode_holdout_days,
)
from tallyworks.plans.demand.settings import HORIZON, MEAN_WINDOW, SEASON

BASELINES = ("last", "mean", "seasonal")
MIN_AUTOREGRESSION_LENGTH = 30


def baseline_forecast_arrays(
    history: Column, steps: int, season: int = SEASON, window: int = MEAN_WINDOW
) -> dict[str, Column]:
    """Return an array of the next ``steps`` forecasts per baseline. ``seasonal`` is null without a full season."""
    repeated_seasons = flatten(
        array_repeat(
            array_tail(history, season).cast("array<double>"), -(-steps // season)
        )
    )
    return {
        "last": array_repeat(try_element_at(history, lit(-1)).cast("double"), steps),
        "mean": array_repeat(array_mean(array_tail(history, window)), steps),
        "seasonal": when(size(history) >= season, F.slice(repeated_seasons, 1, steps)),
    }


def baseline_forecasts(
    histories: Histories, steps: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Return the three baseline forecasts for the ``steps`` days after each series ends."""
    future_df = explode_future_days(
        histories.rows.withColumns(
            baseline_forecast_arrays(col("values"), steps, season)
        ),
        steps,
    )
    return future_df.select(
        *histories.keys,
        "step",
        "ds",
        *(forecast_at_step(name).alias(f"{name}_forecast") for name in BASELINES),
    )


def backtest_baselines(
    histories: Histories, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Return holdout error metrics per series and baseline. ``best`` flags the lowest MAE."""
    split = histories.hold_out(holdout)
    holdout_df = explode_holdout_days(
        split.rows.withColumns(baseline_forecast_arrays(col("train"), holdout, season))
    )
    scores = [
        struct(
            lit(name).alias("model"),
            *(
                value.alias(metric)
                for metric, value in error_metrics(forecast_at_step(name)).items()
            ),
        )
        for name in BASELINES
    ]
    best_baseline = best_model(
        {
            name: F.round(col("scores")[index]["mae"], 9)
            for index, name in enumerate(BASELINES)
        }
    )
    return (
        holdout_df.groupBy(*split.keys)
        .agg(array(*scores).alias("scores"))
        .select(*split.keys, inline("scores"), best_baseline.alias("best"))
        .withColumn("best", col("model") == col("best"))
    )


def differenced_autoregression(histories: Histories, steps: int = HORIZON) -> DataFrame:
    """Forecast with ARIMA(1,1,0): estimate ``phi`` by least squares on first differences, then integrate to levels."""
    n_pairs = col("n") - 2
    lagged_diffs = F.slice("changes", 1, n_pairs)
    current_diffs = F.slice("changes", 2, n_pairs)
    slope = coalesce(
        try_divide(dot(current_diffs, lagged_diffs), dot(lagged_diffs, lagged_diffs)),
        lit(0.0),
    )
    fits_df = (
        histories.rows.where(col("n") >= MIN_AUTOREGRESSION_LENGTH)
        .withColumn("changes", array_diff(col("values")))
        .withColumns(
            {
                "phi": greatest(least(slope, lit(1.0)), lit(-1.0)),
                "level": element_at("values", -1),
                "change": element_at("changes", -1),
            }
        )
    )
    phi, step = col("phi"), col("step")
    geometric_sum = when(phi == 1, step).otherwise(phi * (1 - phi**step) / (1 - phi))
    forecast = col("level") + col("change") * geometric_sum
    return explode_future_days(fits_df, steps).select(
        *histories.keys, "step", "ds", "phi", forecast.alias("forecast")
    )
