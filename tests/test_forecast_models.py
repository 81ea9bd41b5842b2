"""Test fitted models against single-series reference implementations, known parameters and model invariants."""

import math
from collections import defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tallyworks.definitions import sql_definition
from tallyworks.models import fitting
from tallyworks.plans.demand import arima, backtest, queries, sales, smoothing
from tallyworks.plans.demand.histories import Histories
from tallyworks.sources.tables import read_table
from tests.support import assert_same_rows, frame, collect_sorted, run_sql


@pytest.fixture(scope="module")
def series(data_dir) -> dict[str, np.ndarray]:
    daily_pdf = (
        run_sql(sql_definition("demand_series"), data_dir).to_pandas().sort_values("ds")
    )
    return {
        name: rows["y"].to_numpy(float)
        for name, rows in daily_pdf.groupby("subcategory")
    }


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Return a cached function that runs a job and groups its rows by subcategory, sorted ascending."""

    @cache
    def run_job(job) -> dict[str, list]:
        grouped = defaultdict(list)
        for row in sorted(job(spark, data_dir).collect()):
            grouped[row.subcategory].append(row)
        return dict(grouped)

    return run_job


def make_histories(spark, **series) -> Histories:
    rows = [
        (name, date(2020, 1, 1) + timedelta(day), round(y))
        for name, ys in series.items()
        for day, y in enumerate(ys)
    ]
    return Histories.of(frame(spark, "name string, ds date, y bigint", *rows), ["name"])


def get_seasonal_training_data(series: dict) -> dict:
    return {name: y[:-48] for name, y in series.items() if len(y) >= 96}


def get_arima_training_data(series: dict) -> dict:
    training = {name: y[3 : len(y) * 9 // 10] for name, y in series.items()}
    return {name: y for name, y in training.items() if len(y) >= 48 and np.ptp(y)}


def normal_log_likelihood(variance: float, n_obs: int) -> float:
    return -n_obs / 2 * (math.log(math.tau * variance) + 1)


def run_holt_winters(
    y: np.ndarray, alpha: float, beta: float, gamma: float, offsets=(0,) * 25
) -> tuple[np.ndarray, list[float]]:
    """Return additive Holt-Winters errors and 48 forecasts; ``offsets`` adjust the initial trend and 24 seasonals."""
    base, y = y.min(), y - y.min()
    level = y[:24].mean()
    trend, seasonals, errors = (
        (y[24:48].mean() - level) / 24 + offsets[0],
        y[:24] - level + offsets[1:],
        [],
    )
    for day, actual in enumerate(y):
        errors.append(actual - level - trend - seasonals[day % 24])
        level, trend = level + trend + alpha * errors[-1], trend + beta * errors[-1]
        seasonals[day % 24] += gamma * errors[-1]
    return np.array(errors), [
        base + level + (step + 1) * trend + seasonals[(len(y) + step) % 24]
        for step in range(48)
    ]


def run_holt_winters_with_optimal_states(
    y: np.ndarray, *params: float
) -> tuple[np.ndarray, list[float]]:
    """Run Holt-Winters with least-squares initial states; errors are linear in them for fixed smoothing parameters."""
    design = np.transpose(
        [run_holt_winters(0 * y, *params, offsets)[0] for offsets in np.eye(25)]
    )
    return run_holt_winters(
        y, *params, np.linalg.lstsq(design, -run_holt_winters(y, *params)[0])[0]
    )


def reference_adf_test(y: np.ndarray) -> tuple:
    """Return the ADF lag, observation count and test statistic, fitting a separate regression per lag."""
    if len(y) < 30:
        return None, None, None
    y, diffs = y - y.min(), np.diff(y)

    def fit_ols(n_lags: int, start: int) -> tuple[float, float]:
        design = np.array(
            [
                [y[t], 1, *(diffs[t - lag] for lag in range(1, n_lags + 1))]
                for t in range(start, len(diffs))
            ]
        )
        coefs, _, rank, _ = np.linalg.lstsq(design, diffs[start:])
        sse = np.square(diffs[start:] - design @ coefs).sum()
        if rank < n_lags + 2 or sse < 1e-12:
            raise np.linalg.LinAlgError
        return sse, coefs[0] / math.sqrt(
            sse / (len(design) - rank) * np.linalg.inv(design.T @ design)[0, 0]
        )

    max_lag = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    try:
        lag = min(
            range(max_lag + 1),
            key=lambda n_lags: (len(diffs) - max_lag)
            * math.log(fit_ols(n_lags, max_lag)[0])
            + 2 * n_lags,
        )
    except np.linalg.LinAlgError:
        return None, None, None
    return lag, len(diffs) - lag, fit_ols(lag, lag)[1]


def assert_residual_checks(row, residuals: np.ndarray, tolerance: float = 1e-6) -> None:
    centred = residuals - residuals.mean()
    skewness = (centred**3).mean() / centred.std() ** 3
    kurtosis = (centred**4).mean() / centred.var() ** 2 - 3
    expected = [
        residuals.mean(),
        skewness,
        kurtosis,
        len(residuals) / 6 * (skewness**2 + kurtosis**2 / 4),
    ]
    assert [
        row.residual_mean,
        row.skewness,
        row.excess_kurtosis,
        row.jarque_bera,
    ] == approx(expected, tolerance, tolerance)
    assert row.residual_acf == approx(
        [centred[lag:] @ centred[:-lag] / (centred @ centred) for lag in range(1, 11)],
        abs=tolerance,
    )


def test_adf_matches_reference_regressions(series, result):
    adf_results = result(queries.series_stationarity)
    assert adf_results.keys() == series.keys()
    for name, [row] in adf_results.items():
        lag, n_obs, statistic = reference_adf_test(series[name])
        assert (row.n, row.used_lag, row.n_obs, row.statistic) == approx(
            (len(series[name]), lag, n_obs, statistic)
        ), name
        assert row.stationary == (None if statistic is None else statistic < -2.86)
        assert (row.p_value is None) == (statistic is None)


def test_holt_winters_matches_reference_and_is_no_worse_than_grid_search(
    series, result
):
    fits = result(queries.forecast_holt_winters)
    training = get_seasonal_training_data(series)
    assert fits.keys() == training.keys()
    grid = list(product((0.1, 0.3, 0.5, 0.7), (0, 0.01, 0.1), (0, 0.1, 0.2, 0.3)))
    for name, rows in fits.items():
        fit, y = rows[0], training[name]
        assert 0 <= fit.beta <= fit.alpha <= 1 and 0 <= fit.gamma <= 1 - fit.alpha
        errors, forecast = run_holt_winters(y, fit.alpha, fit.beta, fit.gamma)
        assert fit.sse == approx(errors @ errors)
        assert [row.forecast for row in rows] == approx(forecast, abs=1e-6)
        assert [row.actual for row in rows] == list(series[name][-48:])
        assert fit.sse <= 1.0001 * min(
            np.square(run_holt_winters(y, *params)[0]).sum() for params in grid
        )


def test_prediction_intervals_widen_with_horizon(series, result):
    for name, rows in result(queries.forecast_ets_intervals).items():
        fit, y = rows[0], series[name][:-48]
        errors, forecast = run_holt_winters_with_optimal_states(
            y, fit.alpha, fit.beta, fit.gamma
        )
        assert 0 <= fit.beta <= fit.alpha <= 1 and 0 <= fit.gamma <= 1 - fit.alpha
        assert fit.sigma2 == approx(np.square(errors).mean(), rel=1e-5, abs=1e-9)
        assert fit.sigma2 <= result(queries.forecast_holt_winters)[name][0].sse / len(y)
        assert [row.forecast for row in rows] == approx(
            forecast, abs=0.01 * y.std() + 1e-9
        )
        variance_terms = [
            1,
            *(
                (fit.alpha + lag * fit.beta + fit.gamma * (lag % 24 == 0)) ** 2
                for lag in range(1, 48)
            ),
        ]
        for row, margin in zip(
            rows,
            1.959964 * np.sqrt(fit.sigma2 * np.cumsum(variance_terms)),
            strict=True,
        ):
            assert (row.lower_bound, row.upper_bound) == approx(
                (row.forecast - margin, row.forecast + margin), abs=1e-6
            )


def test_smoothing_diagnostics_match_prediction_interval_fit(series, result):
    for name, [row] in result(queries.smoothing_diagnostics).items():
        assert row.sigma2 == approx(
            result(queries.forecast_ets_intervals)[name][0].sigma2
        )
        if row.sigma2 > 1e-9:
            errors, _ = run_holt_winters_with_optimal_states(
                series[name][:-48], row.alpha, row.beta, row.gamma
            )
            assert row.aic == approx(
                2 * 29 - 2 * normal_log_likelihood(row.sigma2, len(errors))
            )
            assert_residual_checks(row, errors, tolerance=0.01)
        elif row.sigma2 == 0:
            assert (row.aic, row.jarque_bera) == (None, None)


def test_auto_ets_selects_lowest_bic(series, result):
    training = {
        name: y for name, y in get_seasonal_training_data(series).items() if np.ptp(y)
    }
    assert result(queries.forecast_auto_ets).keys() == training.keys()
    for name, rows in result(queries.forecast_auto_ets).items():
        y, models = training[name], {
            (row.error_type, row.trend_type): row for row in rows
        }
        assert len(models) == (6 if y.min() > 0 else 3)
        assert [row.bic for row in rows if row.chosen] == [min(row.bic for row in rows)]
        baseline_likelihood = normal_log_likelihood(
            min(y.var(), np.square(np.diff(y)).mean()), len(y)
        )
        assert models["additive", "none"].log_likelihood >= baseline_likelihood - 1e-4
        for row in rows:
            assert row.bic == approx(
                row.n_params * math.log(len(y)) - 2 * row.log_likelihood
            )
            deltas = np.abs(np.diff(row.forecast))
            low, high = {"none": (0, 0), "additive": (1, 1), "damped": (0.8, 0.98)}[
                row.trend_type
            ]
            assert len(deltas) == 47
            assert (deltas[1:] >= low * deltas[:-1] - 1e-6).all() and (
                deltas[1:] <= high * deltas[:-1] + 1e-6
            ).all()


def test_backtest_scores_each_model_on_holdout(series, result):
    comparisons = result(queries.demand_forecast_backtest)
    training = get_seasonal_training_data(series)
    assert comparisons.keys() == training.keys()
    for name, [row] in comparisons.items():
        y, actual = training[name], series[name][-48:]
        ets_forecasts = [
            model.forecast
            for model in result(queries.forecast_auto_ets).get(name, [])
            if model.chosen
        ]
        forecasts = {
            "last": [y[-1]] * 48,
            "mean": [y[-48:].mean()] * 48,
            "seasonal": [*y[-24:]] * 2,
            "holt_winters": [
                day.forecast for day in result(queries.forecast_holt_winters)[name]
            ],
            "auto_ets": ets_forecasts[0] if np.ptp(y) else [y[0]] * 48,
        }
        for model, forecast in forecasts.items():
            for column, divisors in (
                (f"{model}_mape", actual),
                (f"{model}_mape_f", forecast),
            ):
                errors = [
                    abs((a - f) / divisor)
                    for a, f, divisor in zip(actual, forecast, divisors)
                    if divisor
                ]
                assert row[column] == approx(
                    100 * np.mean(errors) if errors else None
                ), (name, column)
        scored_models = [
            model for model in forecasts if row[f"{model}_mape"] is not None
        ]
        assert row.best_model == min(
            scored_models, key=lambda model: row[f"{model}_mape"], default=None
        )
        assert np.ptp(y) or row.best_model in ("last", None)


def test_future_forecasts_use_best_model_refitted_on_full_history(
    spark, series, result
):
    forecasts = result(queries.demand_forecast_ahead)
    assert forecasts.keys() == series.keys()
    padded_histories = make_histories(
        spark, **{name: np.pad(y, (0, 48)) for name, y in series.items()}
    )
    refitted = (
        backtest.held_out_forecasts(padded_histories)
        .toPandas()
        .sort_values("step")
        .groupby("name")
    )
    for name, rows in forecasts.items():
        best_model = next(
            (
                row.best_model
                for row in result(queries.demand_forecast_backtest).get(name, [])
            ),
            None,
        )
        assert {(row.model, row.tested) for row in rows} == {
            (best_model or "mean", best_model is not None)
        }
        expected = (
            refitted.get_group(name)[best_model]
            if best_model
            else [series[name][-48:].mean()] * 48
        )
        assert [row.forecast for row in rows] == approx(list(expected))


def moving_average_errors(y: np.ndarray, mean: float, coefs: list[float]) -> np.ndarray:
    errors = [0.0] * len(coefs)
    for actual in y:
        errors.append(
            actual
            - mean
            - sum(coef * errors[-lag] for lag, coef in enumerate(coefs, 1))
        )
    return np.array(errors[len(coefs) :])


def test_arima_fits_are_invertible_and_consistent_with_forecasts(series, result):
    training = get_arima_training_data(series)
    assert (
        result(queries.arima_diagnostics).keys()
        == result(queries.demand_arima_holdout).keys()
        == training.keys()
    )
    for name, [fit] in result(queries.arima_diagnostics).items():
        y, rows = training[name], result(queries.demand_arima_holdout)[name]
        errors = moving_average_errors(y, fit.fitted_mean, fit.ma_coefficients)
        assert fit.residuals == approx(errors, abs=1e-4)
        assert np.abs(np.roots([1, *fit.ma_coefficients])).max(initial=0) < 1
        assert abs(fit.fitted_mean - y.mean()) <= 2 * y.std()
        best_ma1_mse = min(
            np.square(moving_average_errors(y, y.mean(), [step / 10])).mean()
            for step in range(-9, 10)
        )
        assert 0 < fit.sigma2 <= best_ma1_mse * 1.0001
        likelihood = normal_log_likelihood(np.square(fit.residuals).mean(), len(y))
        assert (fit.log_likelihood, fit.aic, fit.bic) == approx(
            (likelihood, 28 - 2 * likelihood, 14 * math.log(len(y)) - 2 * likelihood)
        )
        assert_residual_checks(fit, np.array(fit.residuals))

        actual = series[name][len(y) + 3 :]
        ma_component = np.convolve(
            np.pad(errors, (0, len(actual))), [1, *fit.ma_coefficients]
        )
        forecast = fit.fitted_mean + ma_component[len(y) :][: len(actual)]
        assert [(row.step, row.actual) for row in rows] == list(enumerate(actual, 1))
        assert [row.forecast for row in rows] == approx(forecast, abs=1e-4)
        assert (rows[0].mae, rows[0].rmae ** 2) == approx(
            [np.abs(actual - forecast).mean()] * 2, abs=1e-4
        )


def test_order_search_covers_grid_and_likelihood_is_non_decreasing_in_lags(
    series, result
):
    training = get_arima_training_data(series)
    assert result(queries.arima_order_selection).keys() == training.keys()
    for name, rows in result(queries.arima_order_selection).items():
        y = training[name]
        d = next(
            (d for d in (0, 1) if (reference_adf_test(np.diff(y, d))[2] or 0) < -2.86),
            2,
        )
        assert [(row.p, row.q, row.d, row.n_params) for row in rows] == [
            (p, q, d, p + q + 1 + (d == 0)) for p in range(4) for q in range(4)
        ]
        likelihoods = np.reshape([row.log_likelihood for row in rows], (4, 4))
        assert np.isfinite(likelihoods).all()
        assert (
            np.diff(likelihoods, axis=0).min() > -1e-6
            and np.diff(likelihoods, axis=1).min() > -1e-6
        )
        if noise_variance := (np.square(np.diff(y, d)).mean() if d else y.var()):
            assert likelihoods[0, 0] == approx(
                normal_log_likelihood(noise_variance, len(y) - d)
            )
        assert [row.aic for row in rows if row.chosen] == [
            min(2 * row.n_params - 2 * row.log_likelihood for row in rows)
        ]


def arma_errors(x: np.ndarray, ar, ma) -> np.ndarray:
    """Compute ARMA residuals recursively. Values and coefficients may each be vectorised across trials."""
    errors = []
    for day, value in enumerate(x):
        ar_term = sum(coef * x[day - lag] for lag, coef in enumerate(ar[:day], 1))
        errors.append(
            value
            - ar_term
            - sum(coef * errors[-lag] for lag, coef in enumerate(ma[:day], 1))
        )
    return np.array(errors)


def differential_evolution_likelihood(
    x: np.ndarray, p: int, q: int, has_mean: bool
) -> float:
    """Return the best log-likelihood differential evolution finds from random starts, within the model's bounds."""
    rng = np.random.default_rng(0)
    pop_size = 40 * (1 + p + q)

    def to_coefficients(angles: np.ndarray) -> list[np.ndarray]:
        coefs = []
        for pacf in 0.999 * np.sin(angles):
            coefs = [
                *(
                    coef + pacf * reversed_coef
                    for coef, reversed_coef in zip(coefs, coefs[::-1])
                ),
                pacf,
            ]
        return [coef * 0.999**lag for lag, coef in enumerate(coefs, 1)]

    def compute_variance(trials: np.ndarray) -> np.ndarray:
        centred = x[:, None] - has_mean * (x.mean() + 0.1 * x.std() * trials[0])
        ar = [-coef for coef in to_coefficients(trials[1 : 1 + p])]
        return np.square(
            arma_errors(centred, ar, to_coefficients(trials[1 + p :]))
        ).mean(axis=0)

    population = rng.uniform(-1.5, 1.5, (1 + p + q, pop_size))
    fitness = compute_variance(population)
    for _ in range(80):
        random_a, random_b = (
            population[:, rng.permutation(pop_size)] for _ in range(2)
        )
        elites = population[:, rng.choice(fitness.argsort()[: pop_size // 5], pop_size)]
        trials = population + rng.uniform(0.3, 0.9, pop_size) * (
            elites - population + random_a - random_b
        )
        scores = compute_variance(trials)
        population, fitness = np.where(
            scores < fitness, trials, population
        ), np.minimum(scores, fitness)
    return normal_log_likelihood(fitness.min(), len(x))


def test_differential_evolution_finds_no_better_fit(spark, sample_dir):
    # These series have poor local optima; the log-likelihoods below are known to be attainable.
    known_likelihoods = {
        ("Жилет, линия 00-0065", 3, 1): -1055.6,
        ("Бомбер, линия 00-0068", 2, 2): -1102.38,
    }
    names = [*(name for name, _, _ in known_likelihoods), "Парка, линия 00-0028"]
    sales_df = read_table(
        spark, str(Path(sample_dir).with_name("sf0.1")), "daily_sales"
    )
    daily_df = sales.aggregate_daily_by_group(
        sales_df.where(col("subcategory").isin(names)), "subcategory"
    )
    histories = Histories.of(daily_df, ["subcategory"])
    training = {
        row.subcategory: np.array(row.train)
        for row in histories.split_by_fraction().rows.collect()
    }
    fits = arima.search_orders(histories).collect()
    assert len(fits) == 16 * len(names)
    for fit in fits:
        reference = differential_evolution_likelihood(
            np.diff(training[fit.subcategory], fit.d), fit.p, fit.q, fit.d == 0
        )
        assert fit.log_likelihood > max(
            reference - 1, known_likelihoods.get(fit[:3], -math.inf)
        ), fit
    models = {
        row[:3]: row.log_likelihood
        for row in smoothing.select_smoothing_models(histories).collect()
    }
    assert models[names[-1], "multiplicative", "additive"] > -1062.11


def test_selected_arima_matches_order_search_and_model_equation(series, result):
    training = get_arima_training_data(series)
    summaries = result(queries.selected_arima_diagnostics)
    assert (
        summaries.keys()
        == result(queries.forecast_selected_arima).keys()
        == training.keys()
    )
    for name, [fit] in summaries.items():
        y, rows = training[name], result(queries.forecast_selected_arima)[name]
        [chosen] = (
            row for row in result(queries.arima_order_selection)[name] if row.chosen
        )
        assert all(fit[column] == chosen[column] for column in chosen.__fields__[:-1])
        assert {row[3:7] for row in rows} == {(fit.p, fit.d, fit.q, fit.log_likelihood)}

        x = list(np.diff(y, fit.d) - fit.fitted_mean)
        errors = list(arma_errors(x, fit.ar_coefficients, fit.ma_coefficients))
        assert (len(fit.ar_coefficients), len(fit.ma_coefficients), fit.n_obs) == (
            fit.p,
            fit.q,
            len(x),
        )
        assert fit.residuals == approx(errors, abs=1e-6) and fit.sigma2 == approx(
            np.square(errors).mean(), abs=1e-9
        )
        assert fit.log_likelihood == approx(normal_log_likelihood(fit.sigma2, len(x)))
        assert fit.bic == approx(
            fit.n_params * math.log(len(x)) - 2 * fit.log_likelihood
        )
        if np.ptp(fit.residuals):
            assert_residual_checks(fit, np.array(fit.residuals))

        for _ in rows:
            terms = [
                *zip(fit.ar_coefficients, x[::-1]),
                *zip(fit.ma_coefficients, errors[::-1]),
            ]
            x.append(sum(coef * value for coef, value in terms))
            errors.append(0)
        forecast = [row.forecast for row in rows]
        actual = series[name][len(y) + 3 :]
        assert np.diff(np.append(y, forecast), fit.d) - fit.fitted_mean == approx(
            x, abs=1e-6
        )
        assert (rows[0].mae, rows[0].rmae ** 2) == approx(
            [np.abs(actual - forecast).mean()] * 2, abs=1e-6
        )


def test_non_converged_fit_has_no_likelihood_and_is_never_selected(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 1)
    histories = make_histories(
        spark,
        wave=100
        + 50 * np.sin(np.arange(200))
        + np.random.default_rng(0).normal(0, 9, 200),
    )
    fits = collect_sorted(arima.search_orders(histories), "p", "q", "aic", "chosen")
    assert fits[0][3] and [fit[2:] for fit in fits[1:]] == [(None, False)] * 15
    assert arima.fit_arima(histories).isEmpty()


def test_mean_is_bounded_and_flagged_only_when_out_of_range(spark):
    noise = np.random.default_rng(0).normal(0, 3, 200)
    histories = make_histories(
        spark, calm=100 + noise, settling=10_000 * 0.9 ** np.arange(200) + noise
    )
    fits_df = arima.fit_arima(histories, (1, 0, 0))
    assert collect_sorted(fits_df, "name", "mean_bounded") == [
        ("calm", False),
        ("settling", True),
    ]


def test_failing_series_does_not_affect_rest_of_chunk(spark):
    def fit_reciprocal(histories: np.ndarray) -> dict:
        return {
            "value": [1 / int(values[0]) for values in histories],
            "path": list(histories),
        }

    series_df = frame(spark, "y array<long>", ([4, 4, 4, 4],), ([0],), ([2],)).coalesce(
        1
    )
    fits_df = series_df.withColumn(
        "fit",
        fitting.make_series_udf(fit_reciprocal, "value double, path array<long>")("y"),
    )
    assert collect_sorted(fits_df) == [
        ([0], (None, None)),
        ([2], (0.5, [2])),
        ([4] * 4, (0.25, [4] * 4)),
    ]


def test_long_series_is_chunked_separately_to_avoid_padding(spark):
    rng = np.random.default_rng(0)
    values = {
        "long": rng.poisson(9, 20_000),
        **{f"short {n}": rng.poisson(9, 150 + n) for n in range(40)},
    }
    chunks = fitting.chunk_by_length(list(values.values()), fitting.CHUNK_CELLS)
    assert [indices.tolist() for indices in chunks] == [list(range(1, 41)), [0]]
    forecasts_df = smoothing.holt_winters_forecasts(make_histories(spark, **values))
    assert forecasts_df.dropna(subset="forecast").count() == 48 * len(values)


@pytest.mark.parametrize("d", [0, 1])
def test_arima_recovers_known_coefficients(spark, d):
    shocks = np.random.default_rng(1).normal(0, 100, 3000)
    values = [0.0]
    for prev_shock, shock in zip(shocks, shocks[1:]):
        values.append(0.6 * values[-1] + shock + 0.3 * prev_shock)
    y = np.round(np.cumsum(values) if d else np.add(values, 5000))
    fit = arima.fit_arima(make_histories(spark, known=y), (1, d, 1)).first()
    assert [*fit.ar_coefficients, *fit.ma_coefficients] == approx([0.6, 0.3], abs=0.05)
    assert (fit.fitted_mean, fit.sigma2) == approx((0 if d else 5000, 10_000), rel=0.05)
    deviations = (
        np.diff([y[2699], *fit.forecast])
        if d
        else np.subtract(fit.forecast, fit.fitted_mean)
    )
    last_deviation = np.diff(y[:2700], d)[-1] - fit.fitted_mean
    assert deviations[0] == approx(
        fit.ar_coefficients[0] * last_deviation
        + fit.ma_coefficients[0] * fit.residuals[-1]
    )
    assert deviations[1:9] == approx(fit.ar_coefficients[0] * deviations[:8])


def test_smoothing_recovers_trend_local_level_and_seasonality(spark):
    noise = np.random.default_rng(2).normal(0, 100, 1500)
    days = np.arange(1500)
    histories = make_histories(
        spark,
        rising=20 * days + noise - 1000,
        wandering=0.6 * noise + 0.4 * noise.cumsum(),
        seasonal=5000 + days + 2000 * np.sin(days * math.tau / 24) + noise,
    )
    trend_types = dict(
        collect_sorted(
            smoothing.select_smoothing_models(histories).where("chosen"),
            "name",
            "trend_type",
        )
    )
    assert (trend_types["rising"], trend_types["wandering"]) == ("additive", "none")
    intervals = smoothing.prediction_intervals(histories).toPandas().set_index("name")
    assert intervals.loc["wandering"].alpha.iloc[0] == approx(0.4, abs=0.06)
    seasonal = intervals.loc["seasonal"]
    assert (seasonal.actual - seasonal.forecast).abs().mean() < 120
    assert (
        seasonal.actual.between(seasonal.lower_bound, seasonal.upper_bound).mean()
        > 0.85
    )


def test_forecasts_ignore_holdout_values_and_other_series(spark):
    rng = np.random.default_rng(3)
    y = rng.poisson(20, 150)
    other_series = {
        f"other {length}": rng.poisson(5, length) for length in range(100, 400, 25)
    }
    single_series = make_histories(spark, kept=y)
    multi_series = make_histories(
        spark, kept=np.concatenate([y[:-14], [999] * 14]), **other_series
    )

    def get_forecasts(histories: Histories):
        return backtest.held_out_forecasts(histories, holdout=14, season=7).drop(
            "actual"
        )

    def get_intervals(histories: Histories):
        return smoothing.prediction_intervals(histories, holdout=14).drop("actual")

    def get_arima_fit(histories: Histories):
        return arima.fit_arima(histories).drop("test")

    for model in (get_forecasts, get_intervals, get_arima_fit, arima.search_orders):
        assert_same_rows(
            model(multi_series).where("name = 'kept'"), model(single_series)
        )


def test_extreme_series_produce_finite_fits_without_failing(spark):
    days = np.arange(110)
    histories = make_histories(
        spark,
        doubling=2 ** np.minimum(days, 55),
        outlier=1 + (days == 30) * 10**12,
        collapse=np.maximum(1, 1000 - 40 * days),
        growing_zigzag=(-1) ** days * days,
    )
    for model in (
        backtest.held_out_forecasts,
        smoothing.prediction_intervals,
        arima.arima_summary,
        arima.search_orders,
    ):
        fits = model(histories).toPandas()
        assert fits["name"].nunique() == 4
        assert np.isfinite(fits.select_dtypes("number")).all(axis=None)


def test_demand_study_writes_and_summarises_all_results(
    spark, data_dir, series, result, tmp_path
):
    frame(spark, "stale int", (1,)).write.parquet(str(tmp_path / "series_acf"))
    summary = {
        row.subcategory: row[1:]
        for row in queries.demand_study_run(spark, data_dir, str(tmp_path)).collect()
    }
    for name in ("sales_features", "demand_series", "series_acf", "series_pacf"):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)),
            run_sql(sql_definition(name), data_dir),
        )
    assert summary.keys() == series.keys()
    for name, y in series.items():
        [adf_result] = result(queries.series_stationarity)[name]
        orders = [
            (row.p, row.d, row.q)
            for row in result(queries.arima_order_selection).get(name, [])
            if row.chosen
        ]
        within_interval = [
            row.lower_bound <= row.actual <= row.upper_bound
            for row in result(queries.forecast_ets_intervals).get(name, [])
        ]
        assert summary[name] == approx(
            (
                len(y),
                "short" if len(y) < 96 else "ok" if np.ptp(y) else "constant",
                adf_result.statistic,
                adf_result.stationary,
                *(orders[0] if orders else [None] * 3),
                next(
                    (
                        row.mae
                        for row in result(queries.demand_arima_holdout).get(name, [])
                    ),
                    None,
                ),
                next(
                    (
                        row.best_model
                        for row in result(queries.demand_forecast_backtest).get(
                            name, []
                        )
                    ),
                    None,
                ),
                np.mean(within_interval) if within_interval else None,
            )
        )


def test_demand_study_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.demand_study_run(spark, empty_dir).collect() == []
