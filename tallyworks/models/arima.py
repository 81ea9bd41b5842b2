"""Fit ARIMA models by conditional Gaussian likelihood (Box and Jenkins, 1970).

Presample values are set to the series mean with zero residuals, so all orders are evaluated on the same
observations. The autoregressive (AR) and moving-average (MA) polynomials are parameterised by their partial
autocorrelations (PACF), which enforces stationarity and invertibility (Monahan, 1984).
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from tallyworks.models.arima_starts import (
    FREQUENCIES,
    partials_to_coefficients,
    build_complex_pair_starts,
    build_real_pair_starts,
    build_unit_root_start,
)
from tallyworks.models.fitting import (
    CACHE_CELLS,
    CHUNK_CELLS,
    MIN_VARIANCE,
    Panel,
    chunk_indices,
    cross_products,
    run_levenberg_marquardt,
    least_squares,
    log_likelihood,
    make_series_udf,
    chunk_panel_series,
    build_panel,
    sum_of_squares,
)

# Keep the roots separated and away from the unit circle, where a single outlier would otherwise push them.
MAX_PARTIAL_AUTOCORRELATION = 0.999
MAX_INVERSE_ROOT = 0.999
# Maximum distance between the fitted and sample means for a fixed-order fit, in standard deviations.
MAX_MEAN_SHIFT = 1.99
# Offsets subtracted from (p, q) to get the lower-order fits used as warm starts.
WARM_START_LAG_OFFSETS = ((1, 0), (0, 1), (1, 1), (2, 2))
# Rounding error may determine the ranking of losses within this relative tolerance.
TIE_TOLERANCE = 1e-9
# Up to this many lags, one multiplication per lag is faster than a single einsum call.
SHORT_RECURSION = 3
FIT_SCHEMA = (
    "fitted_mean double, sigma2 double, ar_coefficients array<double>, ma_coefficients array<double>,"
    " log_likelihood double"
)


def arima(history: Column, order: tuple[int, int, int]) -> Column:
    """Fit an ARIMA model with a fixed (p, d, q) order. The mean is only estimated when d is 0.

    The mean is initially unconstrained. If its shift exceeds ``MAX_MEAN_SHIFT``, the model is refitted
    within that bound and flagged as ``mean_bounded``.
    """
    return make_series_udf(
        _fit_arima_batch, f"{FIT_SCHEMA}, mean_bounded boolean", order=order
    )(history)


def warm_start_arima(
    history: Column,
    order: Sequence[Column],
    smaller: Sequence[Column],
    max_p: int,
    max_q: int,
) -> Column:
    """Fit each row's (p, d, q) order and include its ``parameters``, padded to ``max_p`` and ``max_q`` lags.

    ``smaller`` holds the parameters at ``WARM_START_LAG_OFFSETS``, or null. The result is no worse than those fits.
    """
    # Each chunk waits for its slowest optimiser run, so a few large chunks are faster than many small ones.
    # A chunk with a single order avoids computing lags that only other orders need.
    schema = f"{FIT_SCHEMA}, parameters array<double>"
    fit_udf = make_series_udf(
        _fit_warm_start_batch,
        schema,
        CHUNK_CELLS * 4,
        sorted_by=1,
        max_p=max_p,
        max_q=max_q,
    )
    return fit_udf(history, *order, *smaller)


def _build_lag_polynomial(pacf: np.ndarray) -> np.ndarray:
    """Return the coefficients c of 1 + c1 B + c2 B^2 + ..., with all roots outside the unit circle."""
    return (
        partials_to_coefficients(pacf).T
        * MAX_INVERSE_ROOT ** np.arange(1, len(pacf) + 1)
    ).T


def _trim_zero_lags(coefficients: np.ndarray) -> np.ndarray:
    """Drop trailing lags that are zero for every candidate."""
    return coefficients[: np.flatnonzero(coefficients.any(axis=1)).max(initial=-1) + 1]


def _allocate_aligned_rows(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate uninitialised rows aligned to 64-byte cache lines for faster SIMD writes."""
    stride = n_cols + -n_cols % 8
    buffer = np.empty(n_rows * stride + 8)
    return buffer[-buffer.ctypes.data % 64 // 8 :][: n_rows * stride].reshape(
        n_rows, stride
    )[:, :n_cols]


def _apply_inverse_ma_filter(rows: np.ndarray, ma: np.ndarray) -> None:
    """Apply the inverse MA filter in place. ``rows`` must start with one already filtered row per lag."""
    if not len(ma):
        return
    reversed_ma = np.ascontiguousarray(ma[::-1])
    n_lags = len(ma)
    row_views = list(rows)
    (first_weight, *other_weights), (weighted_sum, term) = (
        reversed_ma,
        _allocate_aligned_rows(2, rows.shape[1]),
    )
    for start, row in enumerate(row_views[n_lags:]):
        if n_lags > SHORT_RECURSION:
            np.einsum(
                "jn,jn->n", reversed_ma, rows[start : start + n_lags], out=weighted_sum
            )
        else:
            np.multiply(first_weight, row_views[start], weighted_sum)
            for t, weight in enumerate(other_weights, start + 1):
                weighted_sum += np.multiply(weight, row_views[t], term)
        row -= weighted_sum


def _errors(parameters: np.ndarray, panel: Panel, p: int) -> np.ndarray:
    """Compute one-step residuals. ``parameters`` holds the mean, ``p`` AR PACF values, then the MA PACF values."""
    flat_params = parameters.reshape(len(parameters), -1)
    n_obs = len(panel.values)
    ar = _trim_zero_lags(_build_lag_polynomial(flat_params[1 : 1 + p]))
    ma = _trim_zero_lags(_build_lag_polynomial(flat_params[1 + p :]))
    reversed_ar = np.vstack([ar[::-1], np.ones(flat_params.shape[1])])
    block_size = max(CACHE_CELLS // flat_params.shape[1], 1)
    centred = np.zeros((len(ar) + min(block_size, n_obs), *parameters.shape[1:]))
    lagged = sliding_window_view(centred.reshape(len(centred), -1), len(ar) + 1, axis=0)
    padded = _allocate_aligned_rows(len(ma) + n_obs, flat_params.shape[1])
    padded[: len(ma)] = 0
    for start in range(0, n_obs, block_size):
        n_rows = min(block_size, n_obs - start)
        rows = padded[start : start + len(ma) + n_rows]
        np.subtract(
            panel.values[start : start + n_rows, None],
            parameters[0],
            out=centred[len(ar) :][:n_rows],
        )
        np.einsum("tnj,jn->tn", lagged[:n_rows], reversed_ar, out=rows[len(ma) :])
        _apply_inverse_ma_filter(rows, ma)
        centred[: len(ar)] = centred[n_rows : n_rows + len(ar)]
    errors = padded[len(ma) :].reshape(n_obs, *parameters.shape[1:])
    min_length = panel.lengths.min()
    errors[min_length:] *= np.arange(min_length, n_obs)[:, None, None] < panel.lengths
    return errors


def _analytic_cross_products(
    parameters: np.ndarray, errors: np.ndarray, panel: Panel, p: int
) -> np.ndarray:
    """Compute ``cross_products`` from analytic derivatives, using three recursions regardless of the order.

    Derivatives with respect to one polynomial's coefficients are lags of a single series (Box and Jenkins, 7.2).
    """
    (n_params, n_series), n_obs = parameters.shape, len(errors)
    ar = np.insert(_build_lag_polynomial(parameters[1 : 1 + p]), 0, 1, axis=0)
    ma = _build_lag_polynomial(parameters[1 + p :])
    buffer = _allocate_aligned_rows(n_params + n_obs, 3 * n_series)
    tiled_ma = np.tile(_trim_zero_lags(ma), 3)
    derivatives = buffer.reshape(-1, 3, n_series)
    mean_derivative = -ar.cumsum(axis=0)
    derivatives[:n_params] = 0
    derivatives[n_params : n_params + p, 0], derivatives[n_params + p :, 0] = (
        mean_derivative[: min(p, n_obs)],
        mean_derivative[p],
    )
    np.subtract(panel.values, parameters[0], out=derivatives[n_params:, 1])
    np.negative(errors, out=derivatives[n_params:, 2])
    _apply_inverse_ma_filter(buffer[n_params - len(tiled_ma) :], tiled_ma)

    def fill_errors_and_jacobian(rows: np.ndarray, series_slice: slice) -> None:
        rows[0], rows[1] = (
            errors[:, series_slice].T,
            derivatives[n_params:, 0, series_slice].T,
        )
        for component, lagged in enumerate((rows[2 : 2 + p], rows[2 + p :]), start=1):
            lagged[:1] = derivatives[n_params - 1 : -1, component, series_slice].T
            for previous, current in pairwise(lagged):
                current[:, 0], current[:, 1:] = 0, previous[:, :-1]

    products = cross_products(fill_errors_and_jacobian, n_params, panel)

    # Coefficients are linear in each individual PACF value, so a unit finite difference is the exact derivative.
    pacf_jacobian = np.tile(np.eye(1 + n_params), (n_series, 1, 1))
    for param_slice in slice(1, 1 + p), slice(1 + p, n_params):
        perturbed = _build_lag_polynomial(
            parameters[param_slice, None] + np.eye(n_params)[param_slice, :, None]
        )
        pacf_jacobian[:, 1:, 1:][:, param_slice] = (
            perturbed - perturbed[:, :1]
        ).transpose(2, 0, 1)
    return pacf_jacobian[:, 1:, 1:].mT @ products @ pacf_jacobian


def _standardise_histories(
    histories: np.ndarray, diff_orders: np.ndarray
) -> tuple[Panel, np.ndarray, np.ndarray, np.ndarray]:
    differenced = [
        np.diff(values.astype(float), d) for values, d in zip(histories, diff_orders)
    ]
    centres = np.array([values.mean() for values in differenced]) * (diff_orders == 0)
    scales = np.array([values.std() or 1.0 for values in differenced])
    return (
        *build_panel(
            (values - c) / s for values, c, s in zip(differenced, centres, scales)
        ),
        centres,
        scales,
    )


def _build_parameter_bounds(
    diff_orders: np.ndarray, lag_mask: list[bool], max_mean_shift: float = np.inf
) -> np.ndarray:
    pacf_bounds = np.outer(lag_mask, [MAX_PARTIAL_AUTOCORRELATION] * len(diff_orders))
    upper = np.vstack([np.where(diff_orders == 0, max_mean_shift, 0), pacf_bounds])
    return np.array([-upper, upper])


def _fit_arima_batch(histories: np.ndarray, order: tuple[int, int, int]) -> list[dict]:
    p, d, _ = order
    panel, *_ = _standardise_histories(histories, np.full(len(histories), d))
    parameters = _fit_order(panel, order, np.inf)
    needs_refit = np.abs(parameters[0]) > MAX_MEAN_SHIFT
    if needs_refit.any():
        parameters[:, needs_refit] = _fit_order(
            panel.take(np.flatnonzero(needs_refit)), order, MAX_MEAN_SHIFT
        )
    fits = _summarise_fits(histories, [order] * len(histories), parameters, p)
    return [
        fit | {"mean_bounded": is_bounded} for fit, is_bounded in zip(fits, needs_refit)
    ]


def _fit_order(
    panel: Panel, order: tuple[int, int, int], max_mean_shift: float
) -> np.ndarray:
    """Fit one order, initialising from white noise and from the best model with at most one AR and one MA lag."""
    (p, d, q), n_series = order, panel.values.shape[1]
    starts = np.zeros((1 + p + q, 2, n_series))
    base_p = min(p, 1)
    base_indices = [0, *[1] * (p > 0), *[1 + p] * (q > 0)]
    bounds = _build_parameter_bounds(
        np.full(n_series, d), [True] * (p + q), max_mean_shift
    )
    starts[base_indices, 1], _ = least_squares(
        partial(_errors, p=base_p),
        panel,
        starts[base_indices, :1],
        bounds[:, base_indices],
        partial(_analytic_cross_products, p=base_p),
    )
    paired_starts = _build_paired_starts([starts[:, 0]] * min(p, q, 2), panel, p)
    return least_squares(
        partial(_errors, p=p),
        panel,
        np.hstack([starts, *paired_starts]),
        bounds,
        partial(_analytic_cross_products, p=p),
    )[0]


def _build_paired_starts(
    smaller: list[np.ndarray], panel: Panel, p: int
) -> list[np.ndarray]:
    """Build starting values from the fits with one and two fewer AR and MA lags, where available."""
    return [
        *(build_real_pair_starts(fit, p) for fit in smaller[:1]),
        *(_build_complex_starts(fit, panel, p) for fit in smaller[1:]),
    ]


def _build_complex_starts(fit: np.ndarray, panel: Panel, p: int) -> np.ndarray:
    """Build complex-root starting values by grid search over frequencies, processing the series in chunks."""

    def build_chunk_starts(series_indices: np.ndarray) -> np.ndarray:
        chunk = panel.take(series_indices)
        return build_complex_pair_starts(
            fit[:, series_indices],
            p,
            _make_paired_loss_fn(fit[:, series_indices], chunk, p),
        )

    return np.dstack(
        [
            build_chunk_starts(indices)
            for indices in chunk_panel_series(panel, len(FREQUENCIES) // 4)
        ]
    )


def _make_paired_loss_fn(
    fit: np.ndarray, panel: Panel, p: int
) -> Callable[..., np.ndarray]:
    """Build a loss function for ``fit`` times quadratic factor pairs, avoiding a recursion per series and pair.

    Each pair filters the fit's residuals. The infinite sum of squares of the output is computed from the residual
    and filter autocovariances, then the decaying tail after the end of the series is subtracted. Only series with
    losses within ``TIE_TOLERANCE`` use the full recursion, as matrix product rounding may depend on the other series.
    """
    n_obs = len(panel.values)
    errors = _errors(fit[:, None], panel, p)[:, 0]
    reversed_errors = np.take_along_axis(
        errors, panel.lengths - 1 - np.arange(n_obs)[:, None], axis=0
    )
    autocovariances = np.fft.irfft(
        np.abs(np.fft.rfft(errors, 2 * n_obs, axis=0)) ** 2, axis=0
    )[:n_obs]
    autocovariances[1:] *= 2
    damping = MAX_INVERSE_ROOT ** np.array([[1], [2]])

    def compute_pair_losses(ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
        padded = np.zeros((n_obs + 4, ar.shape[1]))
        padded[2], padded[3:5], response = 1, ar, padded[2:]
        _apply_inverse_ma_filter(padded, ma)
        filter_autocov = response[:n_obs] + _sum_recurrence_products(
            response[1:3], (response[1:-1], response[2:]), ma
        )
        tail = response[1:-1].T @ reversed_errors, response[2:].T @ reversed_errors
        return filter_autocov.T @ autocovariances - _sum_recurrence_products(
            tail, tail, ma[:, :, None]
        )

    def compute_losses(
        candidates: np.ndarray, ar: np.ndarray, ma: np.ndarray
    ) -> np.ndarray:
        # Each pair needs about four arrays of the same length as the series.
        pair_chunks = chunk_indices(ar.shape[1], 4 * n_obs)
        losses = np.vstack(
            [
                compute_pair_losses(damping * ar[:, indices], damping * ma[:, indices])
                for indices in pair_chunks
            ]
        )
        sorted_losses = np.sort(losses, axis=0)
        tied_indices = np.flatnonzero(
            ~(
                np.diff(sorted_losses, axis=0)
                > TIE_TOLERANCE * np.abs(sorted_losses[1:])
            ).all(axis=0)
        )
        for chunk in chunk_indices(tied_indices.size, n_obs * len(losses)):
            series_indices = tied_indices[chunk]
            losses[:, series_indices] = sum_of_squares(
                _errors(
                    candidates.take(series_indices, axis=2),
                    panel.take(series_indices),
                    p,
                )
            )
        return losses

    return compute_losses


def _sum_recurrence_products(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], ma: np.ndarray
) -> np.ndarray:
    """Return the inner product of two infinite sequences z(t) = -ma1 z(t - 1) - ma2 z(t - 2), given z(0) and z(1)."""
    adjustment = ma[0] * ma[1] / (1 + ma[1])
    variance = (1 + ma[1]) / ((1 - ma[1]) * (1 + ma[1] - ma[0]) * (1 + ma[1] + ma[0]))
    second_term = (
        variance * (left[1] + adjustment * left[0]) * (right[1] + adjustment * right[0])
    )
    return left[0] * right[0] / (1 - ma[1] ** 2) + second_term


def _summarise_fits(
    histories: np.ndarray,
    orders: list[tuple[int, int, int]],
    parameters: np.ndarray,
    max_p: int,
) -> list[dict]:
    """Build a ``FIT_SCHEMA`` row per series on its original scale, from ``parameters`` padded to ``max_p`` AR lags."""
    panel, lengths, centres, scales = _standardise_histories(
        histories, np.array(orders)[:, 1]
    )
    means = centres + scales * parameters[0]
    all_ar = -_build_lag_polynomial(parameters[1 : 1 + max_p]).T
    all_ma = _build_lag_polynomial(parameters[1 + max_p :]).T
    errors = (_errors(parameters[:, None], panel, max_p)[:, 0] * scales).T
    fits = []
    for row, (p, _, q) in enumerate(orders):
        variance = np.maximum(
            np.square(errors[row, : lengths[row]]).mean(), MIN_VARIANCE
        )
        fit = {
            "fitted_mean": means[row],
            "sigma2": variance,
            "ar_coefficients": all_ar[row, :p],
            "ma_coefficients": all_ma[row, :q],
            "log_likelihood": log_likelihood(variance, lengths[row]),
        }
        fits.append(fit if np.isfinite(variance) else dict.fromkeys(fit))
    return fits


def _fit_warm_start_batch(
    histories: np.ndarray, *columns: np.ndarray, max_p: int, max_q: int
) -> list[dict]:
    """Optimise all rows in one batch. White-noise orders are skipped because the series are already centred."""
    orders = np.transpose(columns[:3])
    n_params = 1 + max_p + max_q
    lower_order_fits = np.array(
        [
            [[np.nan] * n_params if fit is None else fit for fit in fits]
            for fits in columns[3:]
        ],
        float,
    )
    panel, *_ = _standardise_histories(histories, orders[:, 1])
    parameters = np.zeros((n_params, len(orders)))
    bounds = np.zeros((2, n_params, len(orders)))
    starts = []
    index_groups = []
    for p, q in {(p, q) for p, _, q in orders.tolist() if p or q}:
        rows = np.flatnonzero((orders[:, 0] == p) & (orders[:, 2] == q))
        candidates = _build_warm_starts(
            lower_order_fits[:, rows].transpose(0, 2, 1), panel.take(rows), p, q, max_p
        )
        starts.append(candidates.reshape(n_params, -1))
        bounds[:, :, rows] = _build_parameter_bounds(
            orders[rows, 1], [*(np.arange(max_p) < p), *(np.arange(max_q) < q)]
        )
        index_groups.append(np.tile(rows, (candidates.shape[1], 1)))
    if starts:
        series_indices = np.concatenate(index_groups, axis=None)
        offset = 0
        errors_fn = partial(_errors, p=max_p)
        cross_products_fn = partial(_analytic_cross_products, p=max_p)
        result = run_levenberg_marquardt(
            errors_fn,
            panel,
            np.hstack(starts),
            series_indices,
            bounds,
            cross_products_fn,
        )
        for indices in index_groups:
            parameters[:, indices[0]], _ = result.best_of(
                offset + np.arange(indices.size).reshape(indices.shape)
            )
            offset += indices.size
    fits = _summarise_fits(histories, orders.tolist(), parameters, max_p)
    return [
        fit | {"parameters": series_params}
        for fit, series_params in zip(fits, parameters.T)
    ]


def _build_warm_starts(
    smaller: np.ndarray, panel: Panel, p: int, q: int, max_p: int
) -> np.ndarray:
    """Build starting values for one order from the lower-order fits at ``WARM_START_LAG_OFFSETS``."""
    nested_starts = [fit[:, None] for fit, n_lags in zip(smaller, (p, q)) if n_lags]
    unit_root_starts = (
        [build_unit_root_start(np.zeros(smaller[0].shape), max_p)] if q else []
    )
    return np.hstack(
        [
            *nested_starts,
            *unit_root_starts,
            *_build_paired_starts(list(smaller[2:][: min(p, q)]), panel, max_p),
        ]
    )
