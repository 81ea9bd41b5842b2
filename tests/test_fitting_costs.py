"""Test that model fitting bounds memory use and avoids redundant computation without changing results."""

import tracemalloc
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pytest import approx

from tallyworks.models import arima, arima_starts, fitting, smoothing


def make_demand(n_series: int, days: int = 350) -> np.ndarray:
    return np.fromiter(np.random.default_rng(0).poisson(20, (n_series, days)), object)


def make_panel(n_series: int, days: int = 350) -> fitting.Panel:
    return arima._standardise_histories(
        make_demand(n_series, days), np.zeros(n_series, int)
    )[0]


def measure_peak_memory_mb(func: Callable, *args) -> float:
    tracemalloc.start()
    try:
        with np.errstate(all="ignore"):
            func(*args)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_least_squares_with_thousands_of_starts_runs_in_bounded_memory():
    starts = np.zeros((2, 100, 100))
    bounds = arima._build_parameter_bounds(np.zeros(100), [True])
    residuals_fn = partial(arima._errors, p=1)
    cross_products_fn = partial(arima._analytic_cross_products, p=1)
    assert (
        measure_peak_memory_mb(
            fitting.least_squares,
            residuals_fn,
            make_panel(100),
            starts,
            bounds,
            cross_products_fn,
        )
        < 60
    )


def test_frequency_scan_runs_in_bounded_memory():
    assert (
        measure_peak_memory_mb(
            arima._build_paired_starts, [np.zeros((5, 100))] * 2, make_panel(100), 2
        )
        < 30
    )


def test_order_search_pass_runs_in_bounded_memory():
    orders = np.tile([[2], [0], [2]], 80)
    lower_order_fits = np.zeros((4, 80, 7))
    assert (
        measure_peak_memory_mb(
            partial(arima._fit_warm_start_batch, max_p=3, max_q=3),
            make_demand(80),
            *orders,
            *lower_order_fits,
        )
        < 60
    )


def test_small_working_set_does_not_change_fit(monkeypatch):
    panel = make_panel(6, 60)
    expected = arima._fit_order(panel, (2, 0, 2), np.inf)
    monkeypatch.setattr(fitting, "WORKING_CELLS", 4000)
    assert np.array_equal(arima._fit_order(panel, (2, 0, 2), np.inf), expected)


def test_smoothing_runs_in_bounded_memory():
    assert measure_peak_memory_mb(smoothing._fit_rate_shares, make_panel(600), 24) < 60
    assert measure_peak_memory_mb(smoothing._fit_trend_batch, make_demand(30), 48) < 80


def test_derivatives_are_evaluated_once_per_point():
    points = []

    def spy_cross_products(
        parameters: np.ndarray, residuals: np.ndarray, panel: fitting.Panel
    ) -> np.ndarray:
        points.extend(parameters.T.tolist())
        return arima._analytic_cross_products(parameters, residuals, panel, 1)

    starts = np.zeros((2, 2, 1))
    zero_width_bounds = np.zeros((2, 2, 1))
    fitting.least_squares(
        partial(arima._errors, p=1),
        make_panel(1),
        starts,
        zero_width_bounds,
        spy_cross_products,
    )
    assert points == [[0, 0]] * 2


def test_small_blocks_and_unused_lags_do_not_change_residuals(monkeypatch):
    panel, _ = fitting.build_panel(np.sin(np.arange(days)) for days in (60, 37, 2))
    parameters = np.random.default_rng(0).uniform(-0.7, 0.7, (4, 2, 3))
    expected = arima._errors(parameters, panel, 2)
    for cells in 1, 42:
        monkeypatch.setattr(arima, "CACHE_CELLS", cells)
        assert np.array_equal(
            arima._errors(np.insert(parameters, [3, 4, 4], 0, axis=0), panel, 3),
            expected,
        )


def test_frequency_scan_computes_residuals_once_per_series(monkeypatch):
    residuals_fn, recursion_counts = arima._errors, []

    def spy_residuals(
        parameters: np.ndarray, panel: fitting.Panel, p: int
    ) -> np.ndarray:
        recursion_counts.append(parameters[0].size)
        return residuals_fn(parameters, panel, p)

    monkeypatch.setattr(arima, "_errors", spy_residuals)
    arima._build_complex_starts(np.zeros((5, 3)), make_panel(3, 60), 2)
    assert sum(recursion_counts) == 3


def test_frequency_scan_selects_same_starts_as_reference_including_ties(monkeypatch):
    spikes = np.eye(50)[[0, 20, 48, 49]]
    wave = np.sin(np.arange(90) * np.pi / 2)
    panel, _ = fitting.build_panel(
        [*make_demand(3), *make_demand(2, 200), *spikes, wave, np.zeros(48)]
    )
    fit = np.zeros((7, 11))
    fit[[0, 1, 4], :5], fit[:, 2] = (
        np.random.default_rng(0).uniform(-0.99, 0.99, (3, 5)),
        np.nan,
    )
    fast_loss_fn = arima._make_paired_loss_fn(fit, panel, 3)

    def compute_reference_losses(
        candidates: np.ndarray, *factors: np.ndarray
    ) -> np.ndarray:
        losses = fitting.sum_of_squares(arima._errors(candidates, panel, 3))
        assert fast_loss_fn(candidates, *factors) == approx(
            losses, rel=fitting.RELATIVE_TOLERANCE
        )
        return losses

    expected = arima_starts.build_complex_pair_starts(fit, 3, compute_reference_losses)
    for cells in fitting.WORKING_CELLS, 100_000:
        monkeypatch.setattr(fitting, "WORKING_CELLS", cells)
        assert np.array_equal(
            arima._build_complex_starts(fit, panel, 3), expected, equal_nan=True
        )


def test_series_udf_chunks_by_model_order_and_preserves_row_order(spark):
    def kernel(histories: np.ndarray, lags: np.ndarray) -> dict:
        return {"first": [values[0] for values in histories], "orders": len(set(lags))}

    udf_fn = fitting.make_series_udf(
        kernel, "first long, orders int", cells=40, sorted_by=1
    ).func
    result = udf_fn(
        pd.Series([np.full(10, row) for row in range(12)]), pd.Series([0, 1, 2] * 4)
    )
    assert result.to_numpy().tolist() == [[row, 1] for row in range(12)]
