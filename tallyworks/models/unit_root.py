"""The augmented Dickey-Fuller regression (Said and Dickey, 1984)."""

import math

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from tallyworks.models.fitting import make_series_udf

MIN_SERIES_LENGTH = 30
# A column is linearly dependent on earlier ones if its orthogonal component is at most this fraction of its norm.
RANK_TOLERANCE = 1e-9


def dickey_fuller(values: Column) -> Column:
    """Run the ADF test with a constant and an AIC-selected lag, returning ``used_lag``, ``n_obs`` and ``statistic``.

    All fields are null if the series is too short, or if the regression is singular or fits perfectly.
    """
    return make_series_udf(
        _run_adf_batch, "used_lag int, n_obs bigint, statistic double"
    )(values)


def _run_adf_batch(histories: np.ndarray) -> dict:
    used_lag, n_obs, statistic = zip(
        *(
            _run_adf_test(values.astype(float)) or (None, None, np.nan)
            for values in histories
        )
    )
    return {
        "used_lag": pd.array(used_lag, "Int32"),
        "n_obs": pd.array(n_obs, "Int64"),
        "statistic": statistic,
    }


def _run_adf_test(values: np.ndarray) -> tuple[int, int, float] | None:
    n_days = len(values)
    if n_days < MIN_SERIES_LENGTH:
        return None
    max_lag = min(math.ceil(12 * (n_days / 100) ** 0.25), n_days // 2 - 2)
    design = _build_design_matrix(values, max_lag)
    r_factor = np.linalg.qr(design, mode="r")
    if (
        np.abs(np.diag(r_factor)) <= RANK_TOLERANCE * np.linalg.norm(design, axis=0)
    ).any():
        return None
    # A single QR factorisation gives the residual sum of squares of every nested regression.
    rss = np.cumsum(r_factor[:1:-1, -1] ** 2)[::-1]
    lag = int(np.argmin(len(design) * np.log(rss) + 2 * np.arange(max_lag + 1)))

    # With the level as the last regressor, its t-statistic follows from the bottom-right 2x2 block of R.
    design = _build_design_matrix(values, lag)[:, [0, *range(2, lag + 2), 1, -1]]
    (r_level, r_explained), (_, r_residual) = np.linalg.qr(design, mode="r")[-2:, -2:]
    return (
        lag,
        len(design),
        np.sign(r_level)
        * r_explained
        / abs(r_residual)
        * math.sqrt(len(design) - lag - 2),
    )


def _build_design_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Stack a constant, the lagged level, ``lags`` lagged differences and the response (the current difference)."""
    diffs_by_lag = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    levels = values[lags:-1]
    return np.column_stack(
        [
            np.ones(len(levels)),
            levels - levels[0],
            diffs_by_lag[:, 1:],
            diffs_by_lag[:, 0],
        ]
    )
