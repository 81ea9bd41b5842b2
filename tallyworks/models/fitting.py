"""Least squares for a whole batch of series at once.

A recursion must step through time, but each step can be taken for hundreds of series and parameter
trials together. Arrays are therefore laid out as (day or parameter, trial, series).
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

# Series times days, padding included.
CHUNK_CELLS = 75_000
# Trials times days whose errors are held at once, however many series and starts are waiting.
WORKING_CELLS = 1_500_000
# Values that stay in a core's cache between the steps that use them.
CACHE_CELLS = 32_000
# Descents begin in groups. The errors of a lone one would be summed in another order, and so rounded differently.
MIN_REFILL_SIZE = 8
# Far more than any sound descent takes. One that is still moving then has failed.
MAX_ITERATIONS = 2000
RELATIVE_TOLERANCE = 1e-6
FINITE_DIFFERENCE_STEP = 1e-7
# The steps tried in each iteration: a factor on the current damping, and one on the step's length.
STEP_TRIALS = ((0.1, 2.5), (0.1, 1), (3, 0.55), (100, 1))
# Keeps the likelihood of a perfect fit finite.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class Panel:
    """Series of the given ``lengths`` side by side, padded with zeros to one length."""

    values: np.ndarray
    lengths: np.ndarray

    @cached_property
    def observed(self) -> np.ndarray:
        """1 on each series' real days, and 0 on its padding."""
        return (np.arange(len(self.values))[:, None] < self.lengths).astype(float)

    def take(self, series: np.ndarray) -> "Panel":
        return Panel(self.values.take(series, axis=1), self.lengths[series])


# The errors of trial parameters on a panel.
ResidualFn = Callable[[np.ndarray, Panel], np.ndarray]
# From each series' parameters and their errors: the ``cross_products`` of the errors' derivatives.
CrossProductFn = Callable[[np.ndarray, np.ndarray, Panel], np.ndarray]


class OptimizationResult(NamedTuple):
    """Where descents ended: their parameters, their sums of squared errors, and whether they had converged."""

    parameters: np.ndarray
    loss: np.ndarray
    converged: np.ndarray

    def best_of(self, rivals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parameters and loss of the best in each column of descent numbers; NaN if it did not converge."""
        winners = np.take_along_axis(rivals, self.loss[rivals].argmin(axis=0)[None], 0)[
            0
        ]
        trusted = np.where(self.converged[winners], 1, np.nan)
        return self.parameters[:, winners] * trusted, self.loss[winners] * trusted


def build_panel(
    series: Iterable[np.ndarray], extra_days: int = 0
) -> tuple[Panel, np.ndarray]:
    """The panel of the series, with room for ``extra_days`` after the longest, and their lengths."""
    series = list(series)
    lengths = np.array([len(values) for values in series])
    observed = np.arange(lengths.max() + extra_days) < lengths[:, None]
    values = np.zeros(observed.shape)
    values[observed] = np.concatenate(series)
    return Panel(values.T.copy(), lengths), lengths


def make_series_udf(
    kernel: Callable[..., dict | list[dict]],
    schema: str,
    cells: int = CHUNK_CELLS,
    sorted_by: int | None = None,
    **options,
) -> Callable[..., Column]:
    """A column function that gives ``kernel`` a chunk of rows at a time and returns its result as a struct.

    A chunk whose arithmetic breaks down is tried again series by series, and one that fails alone gets nulls.
    Rows that are equal in the argument at position ``sorted_by`` share their chunks as far as possible.
    """
    fields = StructType.fromDDL(schema).names

    def fit(arguments: list[np.ndarray], rows: np.ndarray) -> list[pd.DataFrame]:
        try:
            return [
                pd.DataFrame(
                    kernel(*(values[rows] for values in arguments), **options),
                    rows,
                    fields,
                    object,
                )
            ]
        except (ArithmeticError, ValueError):
            if len(rows) > 1:
                return [
                    result for row in rows[:, None] for result in fit(arguments, row)
                ]
            logging.getLogger(__name__).exception("A series could not be fitted")
            return [pd.DataFrame(dict.fromkeys(fields), rows, dtype=object)]

    def run(*columns: pd.Series) -> pd.DataFrame:
        arguments = [column.to_numpy() for column in columns]
        order = (
            np.arange(len(arguments[0]))
            if sorted_by is None
            else arguments[sorted_by].argsort(kind="stable")
        )
        chunks = chunk_by_length(arguments[0][order], cells)
        with np.errstate(all="ignore"):
            results = [
                result for rows in chunks for result in fit(arguments, order[rows])
            ]
        return pd.concat(results).sort_index()

    # Fits are repeatable; the marking only stops the optimiser from copying one into a filter.
    return pandas_udf(run, schema).asNondeterministic()


def chunk_by_length(series: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """Chunks of rows in which no series is twice as long as another, so that little of a panel is padding."""
    lengths = np.array([len(values) for values in series])
    sizes = np.frexp(lengths)[1]
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        per_chunk = max(cells // max(lengths[rows].max(), 1), 1)
        yield from np.split(rows, range(per_chunk, len(rows), per_chunk))


def log_likelihood(variance: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The Gaussian log-likelihood of ``count`` errors whose mean square is ``variance``."""
    return -count / 2 * (np.log(2 * np.pi * np.maximum(variance, MIN_VARIANCE)) + 1)


def sum_of_squares(errors: np.ndarray) -> np.ndarray:
    """Summed over days. A recursion that broke down counts as infinitely bad."""
    squares = np.einsum("t...,t...->...", errors, errors)
    return np.where(np.isnan(squares), np.inf, squares)


def chunk_indices(count: int, cells_each: int) -> list[np.ndarray]:
    """The numbers below ``count`` in groups so small that ``cells_each`` for each fit into ``WORKING_CELLS``."""
    per_group = max(WORKING_CELLS // cells_each, 1)
    return [
        np.arange(first, min(first + per_group, count))
        for first in range(0, count, per_group)
    ]


def chunk_panel_series(panel: Panel, trials: int) -> list[np.ndarray]:
    """The panel's series in groups so small that the errors of ``trials`` for each fit into ``WORKING_CELLS``."""
    days, count = panel.values.shape
    return chunk_indices(count, days * trials)


def least_squares(
    errors_of: ResidualFn,
    panel: Panel,
    starts: np.ndarray,
    bounds: np.ndarray,
    products_of: CrossProductFn | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Each series' best parameters within ``bounds`` (lower, upper), and their sum of squared errors.

    The result is never worse than any of the starts, and it is NaN if the fit did not converge.
    """
    size, start_count, series_count = starts.shape
    owner = np.tile(np.arange(series_count), start_count)
    bounds = np.broadcast_to(bounds, (2, size, series_count))
    reached = run_levenberg_marquardt(
        errors_of, panel, starts.reshape(size, -1), owner, bounds, products_of
    )
    return reached.best_of(np.arange(owner.size).reshape(start_count, series_count))


def run_levenberg_marquardt(
    errors_of: ResidualFn,
    panel: Panel,
    starts: np.ndarray,
    owner: np.ndarray,
    bounds: np.ndarray,
    products_of: CrossProductFn | None = None,
) -> OptimizationResult:
    """Levenberg-Marquardt from every start, on the series that is its ``owner`` and within that series' ``bounds``.

    Each descent stops by its own progress alone, and then makes room for a waiting one. So memory is bounded by
    ``WORKING_CELLS``, and slow descents share their steps through time with new ones instead of running on alone.
    Without ``products_of``, derivatives are estimated by nudging one parameter after the other.
    """
    lower, upper = bounds[:, :, owner]
    parameters = starts.clip(lower, upper)
    days = len(panel.values)
    loss = np.empty(owner.size)
    damping = np.full(owner.size, 0.01)
    iterations = np.zeros(owner.size, int)
    converged = np.ones(owner.size, bool)
    damping_factors, stretches = np.array(STEP_TRIALS).T[:, :, None]

    trials_each = (
        len(STEP_TRIALS) if products_of else max(len(STEP_TRIALS), len(starts) + 1)
    )
    places = max(WORKING_CELLS // (days * trials_each), MIN_REFILL_SIZE)
    by_length = panel.lengths[owner].argsort(kind="stable")
    waiting = np.array_split(
        by_length, -(-owner.size // max(places // 4, MIN_REFILL_SIZE))
    )
    # A descent that found no better step keeps its products. These lead ``moving``, and ``errors`` are the others'.
    moving = np.empty(0, int)
    kept = np.empty((0, len(starts), 1 + len(starts)))
    errors = np.empty((days, 0))
    while waiting or moving.size:
        if waiting and moving.size + waiting[-1].size <= places:
            new = waiting.pop()
            first_errors = errors_of(
                parameters.take(new, axis=1)[:, None], panel.take(owner[new])
            )[:, 0]
            loss[new] = sum_of_squares(first_errors)
            can_improve = (loss[new] > 0) & (loss[new] < np.inf)
            moving = np.append(moving, new[can_improve])
            errors = np.hstack([errors, first_errors.compress(can_improve, axis=1)])
            continue

        part = panel.take(owner[moving])
        here = parameters[:, moving]
        low = lower[:, moving]
        high = upper[:, moving]
        dampings = damping_factors * damping[moving]
        products = kept
        if errors.size:
            at = here[:, len(kept) :]
            on = Panel(part.values[:, len(kept) :], part.lengths[len(kept) :])
            fresh = (
                products_of(at, errors, on)
                if products_of
                else _finite_difference_cross_products(errors_of, at, on)
            )
            products = np.concatenate([kept, fresh])
        steps = _compute_damped_steps(
            products, (here <= low).T, (here >= high).T, dampings
        )
        trials = np.ascontiguousarray(
            (here[:, None] + stretches * steps).clip(low[:, None], high[:, None])
        )
        tried = errors_of(trials, part)
        losses = sum_of_squares(tried)

        best = losses.argmin(axis=0), np.arange(moving.size)
        gain = 1 - losses[best] / loss[moving]
        better = gain > 0
        parameters[:, moving] = np.where(better, trials[:, best[0], best[1]], here)
        loss[moving] = np.where(better, losses[best], loss[moving])
        damping[moving] = np.where(
            better, np.maximum(dampings[best], 1e-8), dampings[-1] * 100
        )
        converged[moving] = ~np.where(
            better, (gain > RELATIVE_TOLERANCE) & (gain < 1), damping[moving] < 1e4
        )
        iterations[moving] += 1
        goes_on = ~converged[moving] & (iterations[moving] < MAX_ITERATIONS)
        stayed = goes_on & ~better
        moved = goes_on & better
        errors = tried.reshape(days, -1).take(
            np.ravel_multi_index(best, losses.shape)[moved], axis=1
        )
        moving = np.append(moving[stayed], moving[moved])
        kept = products[stayed]
        del tried

    return OptimizationResult(parameters, loss, converged)


def cross_products(
    fill: Callable[[np.ndarray, slice], None], size: int, panel: Panel
) -> np.ndarray:
    """Per series, the products of each of ``size`` derivatives with the errors and all derivatives, summed over days.

    ``fill`` writes the errors and then the derivatives of a few series into an array of (row, series, day). Padding
    is left out: it would alter the rounding, and so let a fit depend on the other series.
    """
    days, count = panel.values.shape
    lengths = panel.lengths.tolist()
    at_once = max(2 * CACHE_CELLS // ((1 + size) * days), 1)
    products = np.empty((count, size, 1 + size))
    rows = np.empty((at_once, 1 + size, days))
    for first in range(0, count, at_once):
        series, done = slice(first, first + at_once), 0
        fill(rows[: count - first].swapaxes(0, 1), series)
        for length, run in groupby(lengths[series]):
            alike = slice(done, done := done + len(list(run)))
            np.matmul(
                rows[alike, 1:, :length],
                rows[alike, :, :length].mT,
                out=products[series][alike],
            )
    return np.nan_to_num(products, copy=False, posinf=0, neginf=0)


def _finite_difference_cross_products(
    errors_of: ResidualFn, parameters: np.ndarray, panel: Panel
) -> np.ndarray:
    probed = errors_of(
        parameters[:, None]
        + FINITE_DIFFERENCE_STEP
        * np.eye(len(parameters), len(parameters) + 1, 1)[:, :, None],
        panel,
    )
    probed[:, 1:] -= probed[:, :1]
    by_row = probed.transpose(1, 2, 0)
    products = cross_products(
        lambda rows, series: np.copyto(rows, by_row[:, series]), len(parameters), panel
    )
    return products / (
        FINITE_DIFFERENCE_STEP
        * np.array([1, *[FINITE_DIFFERENCE_STEP] * len(parameters)])
    )


def _compute_damped_steps(
    products: np.ndarray,
    at_lower: np.ndarray,
    at_upper: np.ndarray,
    dampings: np.ndarray,
) -> np.ndarray:
    """One Gauss-Newton step per damping. A parameter that is pressed against its bound stays there."""
    slope = products[:, :, 0]
    curvature = products[:, :, 1:]
    free = ~((at_lower & (slope >= 0)) | (at_upper & (slope <= 0)))
    curvature = curvature * free[:, :, None] * free[:, None, :]
    diagonal = np.einsum("mii->mi", curvature)
    scale = (diagonal + 1e-9 * diagonal.max(axis=1, keepdims=True) + 1e-30)[
        :, :, None
    ] * np.eye(slope.shape[1])
    steps = np.linalg.solve(
        curvature + dampings[:, :, None, None] * scale,
        -(slope * free)[None, :, :, None],
    )
    return steps[..., 0].transpose(2, 0, 1)
