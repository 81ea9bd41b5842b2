"""Tests for jobs that use stored ARIMA fits: forecasting, diagnostics, monitoring and refitting."""

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pytest import approx

from tallyworks.definitions import sql_definition
from tallyworks.plans.demand import arima, monitor, queries
from tests.support import get_executed_plan, frame, collect_sorted, run_sql
from tests.test_forecast_models import arma_errors, make_histories

FIT_SCHEMA = (
    "name string, d int, fitted_mean double, ar_coefficients array<double>, ma_coefficients array<double>,"
    " sigma2 double, n_train long, origin date, state struct<values: array<long>, errors: array<double>>"
)
ORIGIN = date(2019, 12, 31)


@pytest.fixture(scope="module")
def searched(spark, sample_dir, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Run the forecast monitor once and return its fit store directory and sorted output rows."""
    fits_dir = str(tmp_path_factory.mktemp("fits"))
    return fits_dir, collect_sorted(
        queries.demand_forecast_monitor(spark, sample_dir, fits_dir)
    )


def test_resuming_from_state_matches_full_series_recursion(spark):
    rng = np.random.default_rng(0)
    model = arima.model_from_fit()
    rows = [
        (
            d,
            0.0 if d else 9.5,
            list(rng.uniform(-0.3, 0.3, p)),
            list(rng.uniform(-0.3, 0.3, q)),
            rng.poisson(9, 30),
        )
        for p, d, q in product((0, 1, 3), range(3), (0, 1, 3))
    ]
    schema = "d int, fitted_mean double, ar_coefficients array<double>, ma_coefficients array<double>, y array<long>"
    train = F.slice("y", 1, 20)
    holdout = F.slice("y", 21, 10)
    state_df = frame(spark, schema, *rows).withColumn(
        "state", model.state_after(train, model.residuals(train))
    )
    results = state_df.select(
        model.residuals(train),
        model.later_errors(col("state"), holdout),
        model.forecast(col("state"), lit(6)),
    )
    for (d, mean, ar, ma, y), (residuals, holdout_errors, forecast) in zip(
        rows, results.collect(), strict=True
    ):
        assert residuals + holdout_errors == approx(
            arma_errors(np.diff(y, d) - mean, ar, ma)
        )
        extended_series = np.diff(np.append(y[:20], forecast), d) - mean
        assert arma_errors(extended_series, ar, ma)[20 - d :] == approx(
            [0] * 6, abs=1e-9
        )


def test_monitor_resumes_from_each_stored_fit(spark, sample_dir, searched):
    fits_dir, monitor_rows = searched
    daily_demand = (
        run_sql(sql_definition("demand_series"), sample_dir)
        .to_pandas()
        .sort_values("ds")
        .groupby("subcategory")
    )
    forecasts = collect_sorted(
        queries.forecast_selected_arima(spark, sample_dir, fits_dir, stored_fits=True)
    )
    assert [row[:4] for row in monitor_rows] == [
        (*row[:3], row[7]) for row in forecasts
    ]
    assert [row[4] for row in monitor_rows if row[2] == 1] == approx(
        [row[8] for row in forecasts if row[2] == 1]
    )

    fits = queries.selected_arima_diagnostics(
        spark, sample_dir, fits_dir, stored_fits=True
    ).collect()
    assert sorted(fit.subcategory for fit in fits) == sorted(
        {row[0] for row in monitor_rows}
    )
    for fit in fits:
        y = daily_demand.get_group(fit.subcategory)["y"].to_numpy(float)[3:]
        x = np.diff(y, fit.d) - fit.fitted_mean
        errors = arma_errors(x, fit.ar_coefficients, fit.ma_coefficients)[fit.n_obs :]
        z_scores = errors / math.sqrt(fit.sigma2)
        drift = z_scores.cumsum() / np.sqrt(np.arange(len(errors)) + 1)
        expected = [
            y[fit.n_train :] - errors,
            errors,
            z_scores,
            abs(z_scores) > 3,
            drift,
            (abs(drift) > 3).cumsum() > 0,
        ]
        assert np.array(
            [row[4:] for row in monitor_rows if row[0] == fit.subcategory]
        ) == approx(np.transpose(expected))


@pytest.mark.parametrize(
    "job",
    [
        "arima_order_selection",
        "forecast_selected_arima",
        "selected_arima_diagnostics",
        "demand_forecast_monitor",
    ],
)
def test_stored_fits_skip_order_search_and_python_udfs(
    spark, sample_dir, searched, monkeypatch, job
):
    monkeypatch.delattr(arima, "OrderSearch")
    result = getattr(queries, job)(spark, sample_dir, searched[0], stored_fits=True)
    assert "Python" not in get_executed_plan(result) and not result.isEmpty()
    assert arima.get_fit_store(spark, searched[0]).numbers() == [1]


def test_monitor_flags_anomalies_and_drift_for_synthetic_fits(spark):
    fits = frame(
        spark,
        FIT_SCHEMA,
        ("level", 0, 10.0, [], [], 4.0, 60, ORIGIN, ([], [])),
        ("walk", 1, 0.0, [], [], 1e-12, 60, ORIGIN - timedelta(1), ([7], [])),
        ("finished", 0, 1.0, [], [], 1.0, 60, ORIGIN + timedelta(2), ([], [])),
        ("silent", 0, 1.0, [], [], 1.0, 60, ORIGIN, ([], [])),
    )
    actuals = make_histories(
        spark, level=[16, 18, 0, 6], walk=[5, 8], finished=[1, 1], unfitted=[3]
    )
    assert collect_sorted(
        monitor.monitor_forecast_errors(fits, actuals).drop("ds")
    ) == [
        ("level", 1, 16, 10, 6, 3, False, 3, False),
        ("level", 2, 18, 10, 8, 4, True, approx(7 / math.sqrt(2)), True),
        ("level", 3, 0, 10, -10, -5, True, approx(2 / math.sqrt(3)), True),
        ("level", 4, 6, 10, -4, -2, False, 0, True),
        ("walk", 1, 0, 7, -7, None, None, None, None),
        ("walk", 2, 5, 0, 5, None, None, None, None),
        ("walk", 3, 8, 5, 3, None, None, None, None),
    ]
    lenient_df = monitor.monitor_forecast_errors(
        fits, actuals, unusual_above=4, drift_above=5
    ).where("name = 'level'")
    assert collect_sorted(lenient_df, "step", "unusual", "refit_due") == [
        (step, step == 3, False) for step in range(1, 5)
    ]


def test_refit_runs_order_search_only_for_drifted_and_new_series(
    spark, tmp_path, monkeypatch
):
    def search_small_grid(split):
        return arima.select_arima(split, 1, 0)

    noise = np.random.default_rng(0).normal(0, 3, 200)
    store = arima.get_fit_store(spark, str(tmp_path))
    series = {
        "steady": 50 + noise,
        "jumped": 50 + noise + 40 * (np.arange(200) >= 185),
        "short": noise[:20],
    }
    initial_fits = store.read(
        store.publish(
            search_small_grid(make_histories(spark, **series).split_by_fraction())
        )
    )
    monkeypatch.setattr(monitor, "select_arima", search_small_grid)
    actions = monitor.refit_drifted(
        store, make_histories(spark, launched=noise[:100], **series)
    )
    assert collect_sorted(actions, "name", "action", "n_train") == [
        ("jumped", "refitted", 197),
        ("launched", "new", 97),
        ("steady", "kept", 177),
    ]
    assert store.numbers() == [1, 2]
    assert collect_sorted(store.read().where("name = 'steady'")) == collect_sorted(
        initial_fits.where("name = 'steady'")
    )


def test_refit_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.demand_forecast_refit(spark, empty_dir).isEmpty()
