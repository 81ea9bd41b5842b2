"""Credit-score jobs that read the ``applications`` and ``outcomes`` tables from a data directory.

Jobs that write tables use ``output_dir``, which defaults to a new directory in shared storage.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.plans.scoring import (
    bands,
    grids,
    logistic,
    policies,
    ranking,
    scores,
    shortlist,
    significance,
)
from tallyworks.plans.scoring.borrowers import (
    MATURITY_DAYS,
    RECENT_DAYS,
    build_borrower_histories,
)
from tallyworks.plans.scoring.cutoffs import (
    MIN_LABELLED,
    SCORE_LIMITS,
    VENDOR_FLOORS,
    backtest_policies,
)
from tallyworks.plans.scoring.loans import DEFAULTED, LoanBook, mask_labels
from tallyworks.plans.scoring.significance import THRESHOLDS, Thresholds
from tallyworks.plans.scoring.stability import BASELINE_CUTOFF, compute_psi
from tallyworks.runtime import resolve_output_dir
from tallyworks.sources.schemas import RULES
from tallyworks.sources.tables import read_table, write_table


def score_band_analysis(
    spark: SparkSession,
    data_dir: str,
    column: str = "score",
    width: int | float = bands.BAND_WIDTH,
    metrics: bands.Metrics = bands.BAND_METRICS,
) -> DataFrame:
    """Compute volume, approval, default and yield per score band, for all applications and for first loans."""
    return bands.compute_band_metrics(
        LoanBook.read(spark, data_dir, rules=()), column, width, metrics
    )


def score_band_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score-band metrics formatted for display."""
    return bands.format_metrics(score_band_analysis(spark, data_dir))


def rule_ranking_report(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[str] = RULES,
    target: str = DEFAULTED,
    thresholds: Thresholds = THRESHOLDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each rule's significance in three segments, information value and correlation with default."""
    ranked = ranking.rank_rules(
        LoanBook.read(spark, data_dir, rules), target, thresholds
    )
    return write_table(
        ranked, resolve_output_dir(spark, output_dir), "rule_ranking_report"
    )


def mask_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcomes with issued loans flagged and the labels of unissued loans set to null."""
    return mask_labels(read_table(spark, data_dir, "outcomes"))


def weighted_rule_score(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = scores.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each application as a weighted sum of its rule values, rescaled to run from 999 down to 100."""
    return scores.compute_weighted_score(
        read_table(spark, data_dir, "applications"), weights
    )


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute histograms of the application and vendor scores using shared bins."""
    return scores.compute_histogram(LoanBook.read(spark, data_dir), bins)


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of both scores."""
    return scores.compute_monthly_percentiles(LoanBook.read(spark, data_dir))


def score_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of both scores and the default label."""
    return scores.compute_correlation_matrix(LoanBook.read(spark, data_dir))


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each score separates defaults from good loans (AUC and KS) in each segment."""
    return scores.compute_auc_ks(LoanBook.read(spark, data_dir))


def score_grid_declined(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count unissued applications per pair of score bands, and write the grid in long and pivoted form."""
    grid = grids.build_declined_grid(
        grids.aggregate_by_score(LoanBook.read(spark, data_dir))
    )
    return _write_grid(
        grid,
        resolve_output_dir(spark, output_dir),
        "score_grid_declined",
        ["application_count"],
    )


def score_grid_first_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write first-loan default rate and yield per pair of score bands, plus a pivot table for each metric."""
    grid = grids.build_first_loan_grid(
        grids.aggregate_by_score(LoanBook.read(spark, data_dir))
    )
    return _write_grid(
        grid,
        resolve_output_dir(spark, output_dir),
        "score_grid_first_loans",
        ["default_rate", "mean_ltv"],
    )


def rule_value_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, approval, default and yield of repeat loans for each value of each rule."""
    return bands.compute_metrics_by_rule_value(
        LoanBook.read(spark, data_dir).where(~col("is_first"))
    )


def rule_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each rule's values and their labelled loan counts per segment."""
    book = LoanBook.read(spark, data_dir)
    return significance.profile_categories(book, _summarise_rule_categories(book))


def rule_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on the default rate for each binary rule, per segment."""
    book = LoanBook.read(spark, data_dir)
    return significance.select_welch_tests(
        book, significance.run_significance_tests(_summarise_rule_categories(book))
    )


def rule_kruskal_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Kruskal-Wallis test on the default label for each rule with three or more values, per segment."""
    book = LoanBook.read(spark, data_dir)
    return significance.select_kruskal_tests(
        book, significance.run_significance_tests(_summarise_rule_categories(book))
    )


def rule_screening(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Screen all rules for a significant association with default and flag the best in each segment."""
    book = LoanBook.read(spark, data_dir)
    return significance.screen_rules(
        book,
        significance.run_significance_tests(_summarise_rule_categories(book)),
        thresholds,
    )


def rule_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence (WoE) for each value of each rule."""
    book = LoanBook.read(spark, data_dir)
    return ranking.build_woe_table(book, book.frequencies(DEFAULTED))


def rule_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rules by information value (IV) for default and flag the strong predictors."""
    book = LoanBook.read(spark, data_dir).where(col(DEFAULTED).isin(0, 1))
    return ranking.compute_information_values(book, book.frequencies(DEFAULTED))


def rule_target_correlation(
    spark: SparkSession, data_dir: str, k: int = 15
) -> DataFrame:
    """Return the rules and outcome columns most positively correlated with default."""
    return ranking.get_top_correlated(LoanBook.read(spark, data_dir), k)


def rule_shortlist(
    spark: SparkSession,
    data_dir: str,
    weak_up_to: float = THRESHOLDS.strong_iv,
    max_overlap: float = shortlist.MAX_CORRELATION,
    output_dir: str | None = None,
) -> DataFrame:
    """Shortlist strong rules not highly correlated with a stronger one. Write all pairs to ``rule_correlations``."""
    correlations = shortlist.rule_correlations(
        read_table(spark, data_dir, "applications"), RULES
    )
    saved_correlations = write_table(
        correlations, resolve_output_dir(spark, output_dir), "rule_correlations"
    )
    return shortlist.shortlist_rules(
        rule_information_value(spark, data_dir),
        saved_correlations,
        weak_up_to,
        max_overlap,
    )


def population_stability(
    spark: SparkSession, data_dir: str, baseline_before: date = BASELINE_CUTOFF
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each rule and both scores against the baseline."""
    return compute_psi(LoanBook.read(spark, data_dir), baseline_before)


def score_cutoff_policies(
    spark: SparkSession,
    data_dir: str,
    score_limits: Sequence[int] = SCORE_LIMITS,
    vendor_floors: Sequence[int] = VENDOR_FLOORS,
    min_labelled: int = MIN_LABELLED,
) -> DataFrame:
    """Backtest each pair of score cutoffs on historical applications and flag the Pareto-efficient policies."""
    return backtest_policies(
        LoanBook.read(spark, data_dir, rules=()),
        score_limits,
        vendor_floors,
        min_labelled,
    )


def borrower_history(
    spark: SparkSession,
    data_dir: str,
    recent_days: int = RECENT_DAYS,
    maturity_days: int = MATURITY_DAYS,
) -> DataFrame:
    """Return each application with its borrower's prior decisions, loans and defaults as of the application date."""
    applications, outcomes = (
        read_table(spark, data_dir, name) for name in ("applications", "outcomes")
    )
    return build_borrower_histories(applications, outcomes, recent_days, maturity_days)


def rule_decline_sequence(
    spark: SparkSession, data_dir: str, max_rules: int = 10
) -> DataFrame:
    """Select decline rules greedily and report the default rate of the remaining loans after each step."""
    return policies.select_decline_rules(LoanBook.read(spark, data_dir), max_rules)


def default_rule_tree(
    spark: SparkSession, data_dir: str, max_depth: int = 4, min_leaf: int = 100
) -> DataFrame:
    """Fit a decision tree on the rules to separate defaults from good loans, and return its leaves."""
    return policies.fit_rule_tree(LoanBook.read(spark, data_dir), max_depth, min_leaf)


def default_logistic_model(
    spark: SparkSession,
    data_dir: str,
    trained_before: date = logistic.TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save rule weights from loans before the cutoff, then predict each application's default probability."""
    applications, outcomes = (
        read_table(spark, data_dir, name) for name in ("applications", "outcomes")
    )
    model = logistic.fit_default_model(
        LoanBook.of(applications, outcomes), trained_before
    )
    write_table(
        model.as_table(spark),
        resolve_output_dir(spark, output_dir),
        "default_model_weights",
    )
    return logistic.predict_default_probabilities(
        applications, outcomes, model, trained_before
    )


def _summarise_rule_categories(book: LoanBook) -> DataFrame:
    return significance.summarise_categories(book.frequencies("is_first", DEFAULTED))


def _write_grid(
    grid: DataFrame, output_dir: str, name: str, measures: Sequence[str]
) -> DataFrame:
    saved_grid = write_table(grid, output_dir, name)
    for measure in measures:
        write_table(
            grids.pivot_grid(saved_grid, measure), output_dir, f"{name}_{measure}"
        )
    return saved_grid
