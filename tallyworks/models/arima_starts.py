"""Starting values for ARMA optimisation.

A mixed model's likelihood has a local optimum wherever an autoregressive (AR) and a moving-average (MA) factor
nearly cancel. Starting values are therefore built by multiplying lower-order fits by such factor pairs, using
either real roots or complex roots at the peaks and troughs of the lower-order fit's residual spectrum.
"""

from collections.abc import Callable
from itertools import product

import numpy as np

NEAR_UNIT_ROOT = 0.97
# Inverse roots of each (AR, MA) factor pair.
REAL_PAIRS = [
    (sign * ar, sign * ma)
    for sign, (ar, ma) in product(
        (1, -1), ((0.6, 0.7), (0.8, 0.99), (0.97, 0.999), (0.98, 0.9))
    )
]
COMPLEX_RADII = ((0.999, 0.98), (0.98, 0.93), (0.9, 0.8), (0.98, 0.999), (0.93, 0.98))
FREQUENCIES = np.linspace(0, np.pi, 241)
FREQUENCIES_PER_RADIUS = 3


def partials_to_coefficients(pacf: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations (PACF) to the coefficients c of 1 + c1 B + c2 B^2 + ..."""
    coefficients = pacf.copy()
    for lag in range(1, len(pacf)):
        coefficients[:lag] = (
            coefficients[:lag] + pacf[lag] * coefficients[lag - 1 :: -1]
        )
    return coefficients


def build_unit_root_start(parameters: np.ndarray, p: int) -> np.ndarray:
    """Build starting values with one extra MA lag, using a near-unit root to offset overdifferencing.

    For each series, ``parameters`` holds the mean, ``p`` AR PACF values, then the MA PACF values.
    """
    return _multiply_polynomials(
        parameters, p, np.zeros((1, 1)), np.full((1, 1), -NEAR_UNIT_ROOT)
    )


def build_real_pair_starts(parameters: np.ndarray, p: int) -> np.ndarray:
    """Build starting values with one extra AR lag and one extra MA lag."""
    ar, ma = -np.array(REAL_PAIRS).T[:, None]
    return _multiply_polynomials(parameters, p, ar, ma)


def build_complex_pair_starts(
    parameters: np.ndarray, p: int, loss_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Build starting values with two extra AR and MA lags, at the frequencies of the lowest local loss minima.

    ``loss_fn`` receives the candidates and the AR and MA factors used to derive them from ``parameters``.
    """
    starts = []
    for radii in COMPLEX_RADII:
        factors = [
            np.array([-2 * radius * np.cos(FREQUENCIES), radius**2 + 0 * FREQUENCIES])
            for radius in radii
        ]
        candidates = _multiply_polynomials(parameters, p, *factors)
        losses = np.pad(
            loss_fn(candidates, *factors), ((1, 1), (0, 0)), constant_values=np.inf
        )
        local_minima = np.where(
            losses[1:-1] <= np.minimum(losses[:-2], losses[2:]), losses[1:-1], np.inf
        )
        starts.append(
            np.take_along_axis(
                candidates,
                local_minima.argsort(axis=0, kind="stable")[
                    None, :FREQUENCIES_PER_RADIUS
                ],
                1,
            )
        )
    return np.hstack(starts)


def _multiply_polynomials(
    parameters: np.ndarray, p: int, ar: np.ndarray, ma: np.ndarray
) -> np.ndarray:
    """Multiply each series' AR and MA polynomials by every candidate's factors. Trailing lags must be unused."""
    mean, *pacf_blocks = np.split(
        parameters[:, None].repeat(ar.shape[1], axis=1), [1, 1 + p]
    )
    products = []
    for pacf, factor in zip(pacf_blocks, (ar, ma)):
        polynomial = np.concatenate(
            [np.ones_like(mean), partials_to_coefficients(pacf)]
        )
        multiplied = polynomial.copy()
        for lag, coefficient in enumerate(factor, start=1):
            multiplied[lag:] += coefficient[:, None] * polynomial[:-lag]
        products.append(_coefficients_to_partials(multiplied[1:]))
    return np.concatenate([mean, *products])


def _coefficients_to_partials(coefficients: np.ndarray) -> np.ndarray:
    pacf = coefficients.copy()
    for lag in range(len(pacf) - 1, 0, -1):
        pacf[:lag] = (pacf[:lag] - pacf[lag] * pacf[lag - 1 :: -1]) / (
            1 - pacf[lag] ** 2
        )
    return pacf
