"""Check analytic derivatives of ARIMA residuals against central differences of a reference recursion."""

import numpy as np
import pytest
from pytest import approx

from tallyworks.models import arima
from tallyworks.models.fitting import build_panel
from tests.test_forecast_models import arma_errors

FINITE_DIFFERENCE_STEP = 1e-6


def reference_residuals(
    values: np.ndarray, parameters: np.ndarray, p: int
) -> np.ndarray:
    ar = -arima._build_lag_polynomial(parameters[1 : 1 + p])
    ma = arima._build_lag_polynomial(parameters[1 + p :])
    return np.array(arma_errors(values - parameters[0], ar, ma))


@pytest.mark.parametrize(
    ("p", "q"), [(0, 0), (1, 0), (0, 1), (3, 1), (2, 3), (3, 3), (0, 12)]
)
def test_residuals_and_derivatives_match_reference(p, q):
    rng = np.random.default_rng(10 * p + q)
    series = [rng.normal(size=days) for days in (60, 37, 2)]
    parameters = rng.uniform(-0.7, 0.7, (1 + p + q, len(series)))
    panel, _ = build_panel(series)
    residuals = arima._errors(parameters[:, None], panel, p)[:, 0]
    cross_products = arima._analytic_cross_products(parameters, residuals, panel, p)

    for values, series_params, series_residuals, series_products in zip(
        series, parameters.T, residuals.T, cross_products, strict=True
    ):
        steps, expected = FINITE_DIFFERENCE_STEP * np.eye(
            len(series_params)
        ), reference_residuals(values, series_params, p)
        differences = [
            reference_residuals(values, series_params + step, p)
            - reference_residuals(values, series_params - step, p)
            for step in steps
        ]
        jacobian = np.array(differences) / (2 * FINITE_DIFFERENCE_STEP)
        assert series_residuals[: len(values)] == approx(expected)
        assert series_products == approx(
            jacobian @ np.vstack([expected, jacobian]).T, rel=1e-5, abs=1e-6
        )
