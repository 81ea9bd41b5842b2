"""Exponential smoothing in error-correction form (Hyndman, Koehler, Snyder and Grose, 2002)."""

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column

from tallyworks.models.fitting import (
    CHUNK_CELLS,
    Panel,
    least_squares,
    log_likelihood,
    make_series_udf,
    chunk_panel_series,
    build_panel,
    sum_of_squares,
)

SEASONAL_FIT = "alpha double, beta double, gamma double, sse double, residuals array<double>, forecast array<double>"
# Initial (alpha, beta, gamma) search grid for seasonal fits; the best few points are then refined.
SEASONAL_GRID = (
    *product((0.1, 0.3, 0.5, 0.7), (0, 0.01, 0.1), (0, 0.1, 0.3)),
    *product((0.02,), (0, 0.002), (0.2,)),
)
REFINED_STARTS = 3
UNIT, FREE = (0.0, 1.0), (-np.inf, np.inf)
# Bounds on the daily damping factor for each trend type.
TREND_DAMPING = {"none": (0.0, 0.0), "additive": (1.0, 1.0), "damped": (0.8, 0.98)}
# Starting points (alpha, beta as a share of alpha, damping) for non-seasonal fits. They range from a
# constant level to one that tracks every observation.
TREND_STARTS = (
    *((0, 0, damping) for damping in (0.98, 0.85)),
    (0.001, 1, 0.98),
    *product((0.03, 0.15, 0.4), (0, 0.1), (0.98,)),
    *product((0.01, 0.07, 0.3), (0.6,), (0.95, 0.8)),
    (1, 0, 0.8),
)


def holt_winters(
    history: Column,
    steps: int,
    season: int,
    fixed: tuple[float, float, float] | None = None,
) -> Column:
    """Fit additive Holt-Winters, using ``fixed`` alpha, beta and gamma or estimating them by least squares.

    The history must span two seasons, which are used to compute the initial states.
    """
    return make_series_udf(
        _fit_holt_winters_batch, SEASONAL_FIT, steps=steps, season=season, fixed=fixed
    )(history)


def seasonal_state_space(history: Column, steps: int, season: int) -> Column:
    """Fit additive Holt-Winters by maximum likelihood, also estimating the initial states."""
    return make_series_udf(
        _fit_state_space_batch, SEASONAL_FIT, steps=steps, season=season
    )(history)


def trend_smoothing(history: Column, steps: int) -> Column:
    """Return an array of all non-seasonal models, each fitted by maximum likelihood including its initial states.

    Multiplicative errors are tried only if all values are positive. A failed fit has a null likelihood
    and forecast.
    """
    model_schema = "error_type: string, trend_type: string, log_likelihood: double, forecast: array<double>"
    fit_udf = make_series_udf(
        _fit_trend_batch,
        f"models array<struct<{model_schema}>>",
        CHUNK_CELLS // 4,
        steps=steps,
    )
    return fit_udf(history)["models"]


def _run_smoothing_recursion(
    errors: np.ndarray,
    observed: np.ndarray,
    state: np.ndarray,
    rates: np.ndarray,
    damping=None,
) -> None:
    """Convert the values in ``errors`` to one-step errors in place, updating the level and trend in ``state``.

    Past the end of a series, values are 0 and no correction is applied, so the error is the negated forecast.
    """
    level, trend = state
    for error, is_observed in zip(errors, observed):
        if damping is not None:
            trend *= damping
        level += trend
        error -= level
        state += rates * (error * is_observed)


def _subtract_first_value(panel: Panel) -> np.ndarray:
    """Shift each series to start at 0 to preserve precision. The recursions are shift-invariant."""
    return (panel.values - panel.values[0]) * panel.observed


def _unmasked_seasonal_errors(
    rates: np.ndarray, state_offsets: np.ndarray, panel: Panel, season: int
) -> np.ndarray:
    """Return one-step errors, padding included. Any ``state_offsets`` adjust the initial trend and seasonal states."""
    errors = _subtract_first_value(panel)[:, None] + np.zeros(rates[0].shape)
    level = errors[:season].mean(axis=0)
    state = np.array(
        [level, (errors[season : 2 * season].mean(axis=0) - level) / season]
    )
    seasonal_states = errors[:season] - level
    if len(state_offsets):
        scale = np.abs(_subtract_first_value(panel)).max(axis=0)
        state[1] += state_offsets[0] * scale
        seasonal_states += state_offsets[1:] * scale
    for start in range(0, len(errors), season):
        cycle = errors[start : start + season]
        observed = panel.observed[start : start + season]
        cycle -= seasonal_states[: len(cycle)]
        _run_smoothing_recursion(cycle, observed, state, rates[:2])
        seasonal_states[: len(cycle)] += rates[2] * cycle * observed[:, None]
    return errors


def _shares_to_rates(shares: np.ndarray) -> np.ndarray:
    """Map the unit-cube search space to smoothing rates: beta is a share of alpha, and gamma of 1 - alpha."""
    return np.array([shares[0], shares[0] * shares[1], (1 - shares[0]) * shares[2]])


def _seasonal_errors(parameters: np.ndarray, panel: Panel, season: int) -> np.ndarray:
    return (
        _unmasked_seasonal_errors(
            _shares_to_rates(parameters), parameters[3:], panel, season
        )
        * panel.observed[:, None]
    )


def _fit_rate_shares(panel: Panel, season: int) -> np.ndarray:
    grid = np.array(
        [
            (alpha, beta / alpha, gamma / (1 - alpha))
            for alpha, beta, gamma in SEASONAL_GRID
        ]
    ).T
    chunks = map(panel.take, chunk_panel_series(panel, len(SEASONAL_GRID)))
    losses = [
        sum_of_squares(
            _seasonal_errors(grid[:, :, None] * chunk.observed[0], chunk, season)
        )
        for chunk in chunks
    ]
    starts = grid[:, np.hstack(losses).argsort(axis=0, kind="stable")[:REFINED_STARTS]]
    return least_squares(
        partial(_seasonal_errors, season=season),
        panel,
        starts,
        np.reshape(UNIT, (2, 1, 1)),
    )[0]


def _fit_holt_winters_batch(
    histories: np.ndarray, steps: int, season: int, fixed: tuple | None
) -> dict:
    panel, _ = build_panel(histories)
    rates = (
        np.outer(fixed, panel.observed[0])
        if fixed
        else _shares_to_rates(_fit_rate_shares(panel, season))
    )
    return _summarise_seasonal_fits(histories, rates, rates[:0], steps, season)


def _fit_state_space_batch(histories: np.ndarray, steps: int, season: int) -> dict:
    panel, _ = build_panel(histories)
    starts = np.pad(_fit_rate_shares(panel, season), ((0, 1 + season), (0, 0)))[:, None]
    bounds = np.transpose([[UNIT] * 3 + [FREE] * (1 + season)])
    parameters, _ = least_squares(
        partial(_seasonal_errors, season=season), panel, starts, bounds
    )
    return _summarise_seasonal_fits(
        histories, _shares_to_rates(parameters), parameters[3:], steps, season
    )


def _summarise_seasonal_fits(
    histories: np.ndarray,
    rates: np.ndarray,
    state_offsets: np.ndarray,
    steps: int,
    season: int,
) -> dict:
    panel, lengths = build_panel(histories, steps)
    error_paths = _unmasked_seasonal_errors(
        rates[:, None], state_offsets[:, None], panel, season
    )[:, 0].T
    residuals = [path[:length] for path, length in zip(error_paths, lengths)]
    return {
        **dict(zip(("alpha", "beta", "gamma"), rates)),
        "sse": [np.square(errors).sum() for errors in residuals],
        "residuals": residuals,
        "forecast": [
            values[0] - path[len(values) :][:steps]
            for values, path in zip(histories, error_paths)
        ],
    }


def _fit_trend_batch(histories: np.ndarray, steps: int) -> dict:
    scales = np.array([values.std() or 1.0 for values in histories])
    all_indices = np.arange(len(histories))
    positive_indices = np.flatnonzero([values.min() > 0 for values in histories])
    families = {
        "additive": (all_indices, _additive_errors),
        "multiplicative": (positive_indices, _multiplicative_errors),
    }
    models = [[] for _ in histories]
    for error_type, (eligible, residual_fn) in families.items():
        if not eligible.size:
            continue
        series_indices, trend_types = map(
            np.array, zip(*product(eligible, TREND_DAMPING))
        )
        scaled = histories[series_indices] / scales[series_indices]
        panel, lengths = build_panel(scaled)
        parameters, loss = least_squares(
            residual_fn, panel, *_build_trend_search_space(panel, trend_types)
        )
        likelihoods = log_likelihood(
            loss * scales[series_indices] ** 2 / lengths, lengths
        )
        predictions = (
            panel.values[0]
            - _unmasked_trend_errors(
                parameters[:, None], build_panel(scaled, steps)[0]
            )[:, 0]
        )
        for series_index, trend_type, likelihood, prediction, length in zip(
            series_indices, trend_types, likelihoods, predictions.T, lengths
        ):
            model = {"error_type": error_type, "trend_type": str(trend_type)}
            if np.isfinite(likelihood):
                model |= {
                    "log_likelihood": likelihood,
                    "forecast": prediction[length:][:steps] * scales[series_index],
                }
            models[series_index].append(model)
    return {"models": models}


def _build_trend_search_space(
    panel: Panel, trend_types: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starting points and bounds for alpha, beta's share of alpha, initial level, initial trend and damping."""
    alphas, beta_shares, dampings = np.array(TREND_STARTS).T[:, :, None]
    decay_weights = (1 - alphas) ** np.arange(len(panel.values))[
        :, None, None
    ] * panel.observed[:, None]
    levels = (decay_weights * _subtract_first_value(panel)[:, None]).sum(
        axis=0
    ) / decay_weights.sum(axis=0)
    bounds = np.array(
        [
            (UNIT, UNIT, FREE, FREE, TREND_DAMPING[trend_type])
            for trend_type in trend_types
        ]
    ).T
    return (
        np.array(np.broadcast_arrays(alphas, beta_shares, levels, 0.0, dampings)),
        bounds,
    )


def _unmasked_trend_errors(parameters: np.ndarray, panel: Panel) -> np.ndarray:
    alpha, beta_share, level, trend, damping = parameters
    errors = _subtract_first_value(panel)[:, None] + np.zeros(alpha.shape)
    _run_smoothing_recursion(
        errors,
        panel.observed,
        np.array([level, trend]),
        np.array([alpha, alpha * beta_share]),
        damping,
    )
    return errors


def _additive_errors(parameters: np.ndarray, panel: Panel) -> np.ndarray:
    return _unmasked_trend_errors(parameters, panel) * panel.observed[:, None]


def _multiplicative_errors(parameters: np.ndarray, panel: Panel) -> np.ndarray:
    """Return relative errors scaled by the predictions' geometric mean, so least squares maximises the likelihood."""
    errors = _additive_errors(parameters, panel)
    predictions = np.where(panel.observed, panel.values, 1)[:, None] - errors
    return (
        errors
        / predictions
        * np.exp(np.log(predictions).sum(axis=0) / panel.observed.sum(axis=0))
    )
