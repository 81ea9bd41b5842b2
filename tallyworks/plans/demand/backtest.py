"""Backtest five models on the same holdout and forecast each series with its best model."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyworks.models.smoothing import holt_winters
from tallyworks.operators.prepare import union_by_name
from tallyworks.plans.demand.accuracy import best_model, error_metrics
from tallyworks.plans.demand.baselines import BASELINES, baseline_forecast_arrays
from tallyworks.plans.demand.histories import (
    Histories,
    forecast_at_step,
    explode_future_days,
    explode_holdout_days,
)
from tallyworks.plans.demand.settings import HORIZON, SEASON
from tallyworks.plans.demand.smoothing import rank_trend_models, seasonal_split
from tallyworks.runtime import materialize, repartition_for_compute
from tallyworks.sources.tables import write_table

MODELS = (*BASELINES, "holt_winters", "auto_ets")
FALLBACK_MODEL = "mean"


def model_forecast_arrays(
    history: Column, steps: int, season: int
) -> dict[str, Column]:
    """Return an array column of the next ``steps`` forecasts for each model."""
    return {
        **baseline_forecast_arrays(history, steps, season),
        "holt_winters": holt_winters(history, steps, season)["forecast"],
        "auto_ets": rank_trend_models(history, steps)[0]["model"]["forecast"],
    }


def held_out_forecasts(
    histories: Histories, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Return one row per series and holdout day, with the ``actual`` value and one forecast column per model.

    All forecasts are added as columns on the same series row, so no join is needed to combine them.
    """
    forecasts_df = seasonal_split(histories, holdout, season).rows.withColumns(
        model_forecast_arrays(col("train"), holdout, season)
    )
    forecast_cols = (forecast_at_step(model).alias(model) for model in MODELS)
    return explode_holdout_days(forecasts_df).select(
        *histories.keys, "n_train", "step", "ds", "actual", *forecast_cols
    )


def compare_models(
    histories: Histories, output_dir: str, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Write the forecasts to ``held_out_forecasts`` and return each series' error metrics and best model."""
    holdout_df = write_table(
        held_out_forecasts(histories, holdout, season), output_dir, "held_out_forecasts"
    )
    errors = {model: error_metrics(col(model)) for model in MODELS}
    return (
        holdout_df.groupBy(*histories.keys, "n_train")
        .agg(
            *(
                errors[model][metric].alias(f"{model}_{metric}")
                for model in MODELS
                for metric in ("mape", "mape_f")
            )
        )
        .withColumn(
            "best_model", best_model({model: col(f"{model}_mape") for model in MODELS})
        )
    )


def forecast_with_best_models(
    histories: Histories, output_dir: str, steps: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Forecast each series ``steps`` days ahead using the model that performed best on its last ``steps`` days.

    Only the best model is refitted on the full series. Series that are too short to backtest, or
    have no sales in the holdout, fall back to their recent mean.
    """
    histories = replace(histories, rows=materialize(histories.rows))
    best_models_df = compare_models(histories, output_dir, steps, season).select(
        *histories.keys, "best_model"
    )
    joined_df = histories.rows.join(best_models_df, list(histories.keys), "left")
    assigned_df = materialize(
        repartition_for_compute(joined_df, *histories.keys)
    ).withColumns(
        {
            "model": coalesce("best_model", lit(FALLBACK_MODEL)),
            "tested": col("best_model").isNotNull(),
        }
    )
    forecasts_df = union_by_name(
        assigned_df.where(col("model") == model).withColumn("path", forecast_array)
        for model, forecast_array in model_forecast_arrays(
            col("values"), steps, season
        ).items()
    )
    return explode_future_days(forecasts_df, steps).select(
        *histories.keys,
        "step",
        "ds",
        "model",
        "tested",
        forecast_at_step("path").alias("forecast"),
    )
