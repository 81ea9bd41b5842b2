"""Exponential smoothing per series: Holt-Winters, prediction intervals and automatic model selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log,
    pi,
    posexplode_outer,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tallyworks.functions.text import look_up
from tallyworks.models.smoothing import (
    holt_winters,
    seasonal_state_space,
    trend_smoothing,
)
from tallyworks.plans.demand.diagnostics import (
    information_criteria,
    with_residual_checks,
)
from tallyworks.plans.demand.histories import (
    Histories,
    Split,
    forecast_at_step,
    explode_holdout_days,
)
from tallyworks.plans.demand.settings import HORIZON, SEASON, MIN_TRAINING_DAYS

# Alpha, beta and gamma for the fixed-parameter model.
FIXED_RATES = (0.3, 0.01, 0.1)
RATE_COLUMNS = ("alpha", "beta", "gamma")
# Number of estimated parameters per trend type, including initial states and error variance.
TREND_PARAMETER_COUNTS = {"none": 3, "additive": 5, "damped": 6}
NORMAL_97_5 = 1.959964


def seasonal_split(
    histories: Histories, holdout: int = HORIZON, season: int = SEASON
) -> Split:
    """Return the train/holdout split for series with enough training data, including at least two seasons."""
    return histories.hold_out(holdout, max(MIN_TRAINING_DAYS, 2 * season))


def holt_winters_forecasts(
    histories: Histories,
    holdout: int = HORIZON,
    season: int = SEASON,
    fixed: tuple[float, float, float] | None = None,
) -> DataFrame:
    """Return the actual and forecast for each holdout day, with the smoothing parameters and training ``sse``."""
    model = holt_winters(col("train"), holdout, season, fixed)
    return _forecast_holdout(seasonal_split(histories, holdout, season), model).drop(
        "n_train"
    )


def prediction_intervals(
    histories: Histories, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Return state-space forecasts with 95% bounds, which widen as errors propagate through level, trend and season."""
    sigma2 = col("sse") / col("n_train")
    model = seasonal_state_space(col("train"), holdout, season)
    return (
        _forecast_holdout(seasonal_split(histories, holdout, season), model)
        .withColumn(
            "margin", NORMAL_97_5 * sqrt(sigma2 * _forecast_variance_ratio(season))
        )
        .select(
            *histories.keys,
            "step",
            "ds",
            "actual",
            "forecast",
            (col("forecast") - col("margin")).alias("lower_bound"),
            (col("forecast") + col("margin")).alias("upper_bound"),
            *RATE_COLUMNS,
            sigma2.alias("sigma2"),
        )
    )


def state_space_summary(
    histories: Histories, holdout: int = HORIZON, season: int = SEASON
) -> DataFrame:
    """Return smoothing parameters, information criteria and residual checks for the prediction interval model."""
    n_train = col("n_train")
    sigma2 = col("sigma2")
    fits = (
        _fit_model(
            seasonal_split(histories, holdout, season),
            seasonal_state_space(col("train"), holdout, season),
        )
        .select(
            *histories.keys,
            "n_train",
            *RATE_COLUMNS,
            (col("sse") / n_train).alias("sigma2"),
            "residuals",
        )
        .withColumn("log_likelihood", -n_train / 2 * (log(2 * pi() * sigma2) + 1))
    )
    # Count the smoothing parameters, initial seasonal and trend states, and error variance.
    n_params = lit(len(RATE_COLUMNS) + season + 2)
    criteria = information_criteria(col("log_likelihood"), n_params, n_train)
    return with_residual_checks(fits.withColumns(criteria)).drop("residuals")


def rank_trend_models(history: Column, steps: int = HORIZON) -> Column:
    """Return an array of each non-seasonal ``model`` with ``bic`` and ``n_params``, sorted by BIC, failed fits last."""

    def score_model(model: Column) -> Column:
        n_params = look_up(model["trend_type"], TREND_PARAMETER_COUNTS)
        bic = information_criteria(model["log_likelihood"], n_params, size(history))[
            "bic"
        ]
        return struct(
            bic.isNull().alias("failed"),
            bic.alias("bic"),
            n_params.alias("n_params"),
            model.alias("model"),
        )

    return sort_array(transform(trend_smoothing(history, steps), score_model))


def select_smoothing_models(histories: Histories, holdout: int = HORIZON) -> DataFrame:
    """Return all non-seasonal models and their forecasts per non-constant series; ``chosen`` flags the lowest BIC."""
    series = (
        histories.hold_out(holdout)
        .varying()
        .rows.withColumn("ranked", rank_trend_models(col("train"), holdout))
    )
    return series.select("*", posexplode_outer("ranked").alias("place", "fit")).select(
        *histories.keys,
        "fit.model.error_type",
        "fit.model.trend_type",
        "n_train",
        "fit.n_params",
        "fit.model.log_likelihood",
        "fit.bic",
        "fit.model.forecast",
        (col("place") == 0).alias("chosen"),
    )


def _forecast_variance_ratio(season: int) -> Column:
    """Return the ratio of the forecast variance at ``step`` to the one-step-ahead variance.

    An error from j days earlier has weight alpha + j * beta in the forecast, plus gamma if j is a
    multiple of the season length. The ratio is 1 plus the sum of the squared weights, in closed form.
    """
    alpha, beta, gamma = map(col, RATE_COLUMNS)
    n_lags = col("step") - 1.0
    n_seasons = floor(n_lags / season)
    nonseasonal_term = n_lags * (
        alpha**2
        + alpha * beta * (n_lags + 1)
        + beta**2 * (n_lags + 1) * (2 * n_lags + 1) / 6
    )
    return (
        1
        + nonseasonal_term
        + gamma * n_seasons * (2 * alpha + gamma + beta * season * (n_seasons + 1))
    )


def _fit_model(split: Split, model: Column) -> DataFrame:
    return split.rows.withColumn("fit", model).select("*", "fit.*").drop("fit")


def _forecast_holdout(split: Split, model: Column) -> DataFrame:
    return explode_holdout_days(_fit_model(split, model)).select(
        *split.keys,
        "step",
        "ds",
        "actual",
        forecast_at_step("forecast").alias("forecast"),
        *RATE_COLUMNS,
        "sse",
        "n_train",
    )
