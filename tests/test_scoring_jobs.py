"""Test learned policies and approximations against brute-force references, and check the scoring jobs' saved outputs."""

import math
from datetime import date
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tallyworks.definitions import sql_definition
from tallyworks.plans.scoring import (
    queries,
    ranking,
    shortlist,
    significance,
    stability,
)
from tallyworks.plans.scoring.loans import LoanBook
from tallyworks.plans.scoring.significance import Thresholds
from tallyworks.plans.scoring.study import run_score_study
from tallyworks.sources.schemas import RULES
from tests.support import assert_same_rows, frame, collect_sorted, run_sql


@pytest.fixture(scope="module")
def loans(data_dir) -> pd.DataFrame:
    query = "SELECT * FROM applications LEFT JOIN outcomes ON loan_id = application_id ORDER BY application_id"
    return run_sql(query, data_dir).to_pandas()


def get_features_and_labels(loans: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    labelled_pdf = loans[loans.dpd_20_75.isin([0, 1])]
    return labelled_pdf[list(RULES)].fillna(0).to_numpy(
        int
    ), labelled_pdf.dpd_20_75.to_numpy(int)


@pytest.mark.parametrize(
    ("groups", "statistic", "dof", "p_value"),
    [
        (([1, 2, 3, 4], [2, 4, 6, 8, None]), -1.732051, 4.411765, 0.151580),
        (([1, 1], [0, 0]), None, None, None),
        (([1, 2, 3], [4, 5, 6], [7, 8, 9]), 7.2, 2, 0.027324),
        (([0, 0, 0, 1], [0, 0, 1, 1], [0, 1, 1, 1, None]), 1.833333, 2, 0.399850),
        (([1], [1], [1]), None, 2, None),
    ],
)
def test_significance_tests_match_worked_examples(
    spark, groups, statistic, dof, p_value
):
    rows = [
        ([value], True, target)
        for value, targets in enumerate(groups)
        for target in targets
    ]
    loan_book = LoanBook(
        frame(spark, "rule_values array<int>, is_first boolean, target int", *rows),
        ("rule",),
    )
    results_df = significance.run_significance_tests(
        significance.summarise_categories(
            loan_book.frequencies("is_first", "target"), "target"
        )
    )
    assert (
        collect_sorted(results_df, "statistic", "dof", "p_value")
        == [approx((statistic, dof, p_value), abs=1e-5)] * 2
    )


def test_decline_rules_match_greedy_search(spark, data_dir, loans):
    features, labels = get_features_and_labels(loans)
    expected = []
    for step in range(1, 11):
        triggered = features > 0
        excess_defaults = [
            int(labels[mask].sum())
            - int(mask.sum()) * Fraction(int(labels.sum()), len(labels))
            for mask in triggered.T
        ]
        if max(excess_defaults) <= 0:
            break
        best_index = excess_defaults.index(max(excess_defaults))
        declined_labels, features, labels = (
            labels[triggered[:, best_index]],
            features[~triggered[:, best_index]],
            labels[~triggered[:, best_index]],
        )
        expected.append(
            (
                step,
                RULES[best_index],
                len(declined_labels),
                declined_labels.sum(),
                len(labels),
                labels.mean(),
            )
        )
    assert len(expected) > 2
    assert collect_sorted(queries.rule_decline_sequence(spark, data_dir)) == expected


def test_decision_tree_selects_best_split_at_every_node(spark, data_dir, loans):
    def compute_impurity(labels: np.ndarray) -> Fraction:
        return Fraction(int(labels.sum() * (len(labels) - labels.sum())), len(labels))

    def build_leaves(
        features: np.ndarray, labels: np.ndarray, path: list[str]
    ) -> list[tuple]:
        splits = [
            (
                compute_impurity(labels[column <= threshold])
                + compute_impurity(labels[column > threshold]),
                rule_index,
                threshold,
            )
            for rule_index, column in enumerate(features.T)
            for threshold in np.unique(column)
            if len(path) < 4 and 100 <= (column <= threshold).sum() <= len(labels) - 100
        ]
        if not splits or min(splits)[0] >= compute_impurity(labels):
            return [(" AND ".join(path), len(labels), labels.sum(), labels.mean())]
        _, rule_index, threshold = min(splits)
        branch_masks = {
            "<=": features[:, rule_index] <= threshold,
            ">": features[:, rule_index] > threshold,
        }
        return [
            leaf
            for op, mask in branch_masks.items()
            for leaf in build_leaves(
                features[mask],
                labels[mask],
                [*path, f"{RULES[rule_index]}{op}{threshold}"],
            )
        ]

    assert collect_sorted(queries.default_rule_tree(spark, data_dir)) == sorted(
        build_leaves(*get_features_and_labels(loans), [])
    )


def test_decision_tree_without_valid_split_returns_only_root(spark, awkward_dir):
    assert collect_sorted(
        queries.default_rule_tree(spark, awkward_dir, min_leaf=5000), "leaf_path"
    ) == [("",)]


@pytest.mark.parametrize(
    "job",
    [
        queries.rule_decline_sequence,
        queries.default_rule_tree,
        queries.default_logistic_model,
    ],
)
def test_training_on_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_logistic_probabilities_match_newtons_method(spark, data_dir, loans, tmp_path):
    train_mask = loans.application_date < date(2024, 7, 1)
    features, labels = get_features_and_labels(loans[train_mask])
    design_matrix = np.insert(features, 0, 1, axis=1).astype(float)
    weights = np.zeros(len(RULES) + 1)
    l2_penalty = np.diag([0.0] + [1.0] * len(RULES))
    for _ in range(15):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + l2_penalty @ weights
        )

    scored_pdf = (
        queries.default_logistic_model(spark, data_dir, output_dir=str(tmp_path))
        .toPandas()
        .sort_values("application_id")
    )
    log_odds = weights[0] + loans[list(RULES)].fillna(0).to_numpy(float) @ weights[1:]
    assert scored_pdf.probability.to_numpy() == approx(
        1 / (1 + np.exp(-log_odds)), abs=0.002
    )
    expected_roles = np.where(
        loans.dpd_20_75.isin([0, 1]),
        np.where(train_mask, "train", "test"),
        "unlabelled",
    )
    assert list(scored_pdf.sample_role) == list(expected_roles)
    saved_weights = dict(
        collect_sorted(spark.read.parquet(str(tmp_path / "default_model_weights")))
    )
    assert saved_weights == approx(dict(zip(["intercept", *RULES], weights)), abs=0.01)


def test_probabilities_are_null_unless_training_set_has_both_classes(
    spark, awkward_dir
):
    scored_df = queries.default_logistic_model(
        spark, awkward_dir, trained_before=date(2000, 1, 1)
    )
    assert set(collect_sorted(scored_df, "sample_role", "probability")) == {
        ("test", None),
        ("unlabelled", None),
    }


def test_approximate_monthly_percentiles_are_within_rank_error(spark, data_dir, loans):
    melted_pdf = loans.melt(
        "application_date", ["score", "vendor_score"], "score_type"
    ).dropna()
    groups = melted_pdf.groupby(
        ["score_type", melted_pdf.application_date.map(lambda day: day.replace(day=1))]
    ).value
    rows = queries.score_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == 7 * groups.ngroups
    for row in rows:
        values = np.sort(groups.get_group((row.score_type, row.month_start)))
        ranks = np.flatnonzero(values == row.score_value) + 1
        assert row.value_count == len(values)
        assert (
            np.abs(ranks - len(values) * row.pct / 100).min() <= 0.001 * len(values) + 1
        )


def test_band_analysis_accepts_custom_column_width_and_metrics(spark, data_dir, loans):
    rule_bands_df = queries.score_band_analysis(
        spark, data_dir, "rule_97", 1, ["main_debt"]
    ).where("segment = 'all'")
    assert dict(collect_sorted(rule_bands_df, "band", "main_debt")) == approx(
        loans.groupby("rule_97").main_debt.mean().to_dict()
    )
    debt_bands_df = queries.score_band_analysis(
        spark, data_dir, "main_debt", 5000, {"top": ("score", "max")}
    ).where("segment = 'all'")
    assert (
        dict(collect_sorted(debt_bands_df, "band", "top"))
        == loans.groupby(loans.main_debt // 5000 * 5000).score.max().to_dict()
    )


def test_ranking_report_accepts_custom_rules_target_and_thresholds(
    spark, awkward_dir, tmp_path
):
    strict_thresholds = Thresholds(min_group_size={"all": 10}, alpha=1e-6, strong_iv=50)
    queries.rule_ranking_report(
        spark,
        awkward_dir,
        ["rule_9", "rule_4"],
        "fpd_30",
        strict_thresholds,
        str(tmp_path),
    )
    report_df = spark.read.parquet(str(tmp_path / "rule_ranking_report"))
    columns = ("rule", "iv_rank", "significant_segments", "p_first", "strong")
    assert collect_sorted(report_df, *columns) == [
        ("rule_4", 1, 1, None, False),
        ("rule_9", 2, 0, None, False),
    ]


@pytest.mark.parametrize(
    ("job", "measures"),
    [
        (queries.score_grid_declined, ["application_count"]),
        (queries.score_grid_first_loans, ["default_rate", "mean_ltv"]),
    ],
)
def test_score_grids_are_also_written_as_pivot_tables(
    spark, awkward_dir, tmp_path, job, measures
):
    grid_pdf = job(spark, awkward_dir, str(tmp_path)).toPandas()
    for measure in measures:
        actual_pdf = (
            pd.read_parquet(tmp_path / f"{job.__name__}_{measure}")
            .set_index("vendor_band")
            .sort_index()
        )
        expected_pdf = grid_pdf.pivot(
            index="vendor_band", columns="flipped_band", values=measure
        ).rename(columns=str)
        pd.testing.assert_frame_equal(
            actual_pdf, expected_pdf, check_dtype=False, check_names=False
        )


def test_score_study_on_pandas_csv_exports_matches_reference_sql(
    spark, awkward_dir, tmp_path
):
    csv_paths = [str(tmp_path / f"{name}.csv") for name in ("applications", "outcomes")]
    for name, path in zip(("applications", "outcomes"), csv_paths):
        pd.read_parquet(f"{awkward_dir}/{name}.parquet").to_csv(path)
    frame(spark, "stale int", (1,)).write.parquet(str(tmp_path / "rule_woe"))
    row_counts = collect_sorted(run_score_study(spark, *csv_paths, str(tmp_path)))
    assert len(row_counts) == 10
    for name, row_count in row_counts:
        expected = run_sql(sql_definition(name), awkward_dir)
        assert row_count == expected.num_rows
        assert_same_rows(spark.read.parquet(str(tmp_path / name)), expected)


def test_label_correlation_is_numerically_stable_with_large_offset(spark):
    rows = [
        ([10**8 + delta], label, None)
        for delta, label in ((0, 0), (0, 0), (1, 0), (1, 1))
    ] + [([0], None, 1)]
    loan_book = LoanBook(
        frame(spark, "rule_values array<int>, dpd_20_75 int, fpd_30 int", *rows),
        ("big",),
    )
    [row] = ranking.compute_label_correlations(
        loan_book, loan_book.frequencies("dpd_20_75", "fpd_30")
    ).collect()
    assert row[:] == approx(("big", 1 / math.sqrt(3), None))


def test_rule_correlations_are_exact_at_int32_limits(spark):
    rows = [(2**31 - 1 - delta, delta - 2**31, 5) for delta in range(3)] + [
        (0, None, None),
        (None, 0, 7),
    ]
    df = frame(spark, "a int, b int, c int", *rows).repartition(2)
    correlations_df = shortlist.rule_correlations(df, ["a", "b", "c"]).where(
        "rule = 'a'"
    )
    assert collect_sorted(correlations_df) == [
        ("a", "a", 1, 4),
        ("a", "b", -1, 3),
        ("a", "c", None, 3),
    ]


def test_shortlist_matches_greedy_selection_over_correlation_matrix(
    spark, data_dir, loans, tmp_path
):
    shortlist_rows = (
        queries.rule_shortlist(spark, data_dir, 0.02, 0.15, str(tmp_path))
        .orderBy("iv_rank")
        .collect()
    )
    features_pdf = loans[list(RULES)].astype(float)
    corr_matrix = features_pdf.corr()
    selected_rules = []
    saved_matrix = pd.read_parquet(tmp_path / "rule_correlations").pivot(
        index="rule", columns="other_rule"
    )["correlation"]
    assert saved_matrix.loc[list(RULES), list(RULES)].to_numpy() == approx(
        corr_matrix.to_numpy(), nan_ok=True
    )
    for row in shortlist_rows:
        abs_correlations = (
            corr_matrix.loc[row.rule, selected_rules].abs().round(9).dropna()
        )
        assert row.closest_rule == (
            abs_correlations.idxmax() if len(abs_correlations) else None
        )
        assert row.verdict == (
            "weak"
            if row.iv <= 0.02
            else "redundant" if abs_correlations.max() > 0.15 else "kept"
        )
        assert row.pair_count == (
            row.closest_rule
            and len(features_pdf[[row.rule, row.closest_rule]].dropna())
        )
        selected_rules += [row.rule] * (row.verdict == "kept")
    assert len(shortlist_rows) == len(RULES) and {
        row.verdict for row in shortlist_rows
    } == {"weak", "redundant", "kept"}


def test_shortlist_marks_all_rules_weak_on_empty_input(spark, empty_dir):
    assert collect_sorted(
        queries.rule_shortlist(spark, empty_dir), "verdict", "closest_rule"
    ) == [("weak", None)] * len(RULES)


def test_psi_is_zero_without_drift_and_null_without_baseline(spark):
    baseline_date = date(2024, 6, 30)
    comparison_date = date(2024, 7, 9)
    rows = [
        (baseline_date, [0], 49, math.inf),
        (baseline_date, [1], 50, -0.5),
        (comparison_date, [0], 0, None),
        (comparison_date, [0], 99, -50.0),
    ]
    schema = (
        "application_date date, rule_values array<int>, score int, vendor_score double"
    )
    loan_book = LoanBook(frame(spark, schema, *rows), ("flag",))
    flag_psi = 0.5 * math.log(2) + (1e-6 - 0.5) * math.log(2e-6)
    expected = {"flag": approx(flag_psi), "score": 0, "vendor_score": 0}
    psi_rows = collect_sorted(stability.compute_psi(loan_book))
    assert psi_rows == [
        (name, date(2024, 7, 1), 2, 2, psi) for name, psi in expected.items()
    ]
    assert set(
        collect_sorted(
            stability.compute_psi(loan_book, baseline_date), "baseline_count", "psi"
        )
    ) == {(0, None)}
