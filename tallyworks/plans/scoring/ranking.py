"""Rank rules by predictive power for default: weight of evidence (WoE), information value (IV) and correlation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    log,
    when,
)

from tallyworks.functions.aggregates import (
    REAL,
    UNITS,
    total,
    sum_measures,
    weighted_means,
    weighted_pearson,
)
from tallyworks.functions.numbers import ratio
from tallyworks.operators.joins import join_null_safe
from tallyworks.operators.ordering import top_k
from tallyworks.operators.prepare import union_by_name
from tallyworks.plans.scoring.loans import (
    DEFAULTED,
    FIRST_PAYMENT_MISSED,
    LABELS,
    SEGMENTS,
    LoanBook,
)
from tallyworks.plans.scoring.significance import (
    THRESHOLDS,
    Thresholds,
    summarise_categories,
    filter_by_min_group_size,
    run_significance_tests,
)
from tallyworks.runtime import materialize

# Replaces a zero share to avoid log(0).
SHARE_EPSILON = 0.000001
CORRELATION_TARGETS = {"corr_dpd": DEFAULTED, "corr_fpd": FIRST_PAYMENT_MISSED}


def compute_woe(frequencies: DataFrame, target: str = DEFAULTED) -> DataFrame:
    """Compute each rule value's share of bad (1) and good (0) loans and its WoE, ``ln(good_share / bad_share)``."""
    predicates = {
        "labelled_count": "is not null",
        "bad_count": "= 1",
        "good_count": "= 0",
    }
    category_counts = frequencies.groupBy("rule_no", "category").agg(
        *sum_measures(
            {
                name: f"if(`{target}` {predicate}, n, 0)"
                for name, predicate in predicates.items()
            },
            UNITS,
        )
    )
    shares = {}
    for outcome in ("bad", "good"):
        share = ratio(
            col(f"{outcome}_count"),
            F.sum(f"{outcome}_count").over(Window.partitionBy("rule_no")),
        )
        shares[f"{outcome}_share"] = when(share == 0, SHARE_EPSILON).otherwise(share)
    return category_counts.withColumns(shares).withColumn(
        "woe", log(col("good_share") / col("bad_share"))
    )


def build_woe_table(
    book: LoanBook, frequencies: DataFrame, target: str = DEFAULTED
) -> DataFrame:
    """Return the ``compute_woe`` result with rule names in place of rule numbers."""
    return (
        compute_woe(frequencies, target).select(book.rule_name(), "*").drop("rule_no")
    )


def compute_information_values(
    book: LoanBook,
    frequencies: DataFrame,
    target: str = DEFAULTED,
    iv_threshold: float = THRESHOLDS.strong_iv,
) -> DataFrame:
    """Rank all rules by information value. The IV is 0 if there are no good loans or no bad loans."""
    rule_ivs = (
        union_by_name([compute_woe(frequencies, target), book.rule_numbers()])
        .groupBy("rule_no")
        .agg(total("(good_share - bad_share) * woe", REAL).alias("iv"))
    )
    ranked = top_k(
        rule_ivs, [F.round("iv", 9).desc(), asc("rule_no")], len(book.rules), "iv_rank"
    )
    return ranked.select(
        book.rule_name(), "iv", (col("iv") > iv_threshold).alias("strong"), "iv_rank"
    )


def compute_label_correlations(book: LoanBook, frequencies: DataFrame) -> DataFrame:
    """Compute each rule's Pearson correlation with the default and missed-first-payment labels."""
    inputs = {
        name: (col("category"), col(label), col("n"))
        for name, label in CORRELATION_TARGETS.items()
    }
    means = frequencies.groupBy("rule_no").agg(
        *(weighted_means(*cols).alias(name) for name, cols in inputs.items())
    )
    # Safe to broadcast: one row per rule.
    with_means = join_null_safe(frequencies, broadcast(means), ["rule_no"], "left")
    corr_exprs = (
        weighted_pearson(*cols, col(name)).alias(name) for name, cols in inputs.items()
    )
    correlations = (
        union_by_name([with_means, book.rule_numbers()])
        .groupBy("rule_no")
        .agg(*corr_exprs)
    )
    return correlations.select(book.rule_name(), *CORRELATION_TARGETS)


def get_top_correlated(book: LoanBook, k: int = 15) -> DataFrame:
    """Return the top ``k`` rules and labels by signed correlation with default, including the default label itself."""
    labelled = book.where(
        col(DEFAULTED).isNotNull() | col(FIRST_PAYMENT_MISSED).isNotNull()
    ).with_features(LABELS)
    correlations = compute_label_correlations(
        labelled, labelled.frequencies(*CORRELATION_TARGETS.values())
    )
    top_features = top_k(
        correlations,
        [F.round("corr_dpd", 9).desc_nulls_last(), asc("rule")],
        k,
        "corr_rank",
    )
    return top_features.select(
        col("rule").alias("feature"), "corr_rank", *CORRELATION_TARGETS
    )


def rank_rules(
    book: LoanBook, target: str = DEFAULTED, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return one row per rule with its p-values, IV and correlations, scanning the loan book once."""
    frequencies = materialize(
        book.frequencies(
            *dict.fromkeys(("is_first", target, *CORRELATION_TARGETS.values()))
        )
    )
    test_results = filter_by_min_group_size(
        run_significance_tests(summarise_categories(frequencies, target)), thresholds
    )
    p_values = test_results.groupBy(book.rule_name()).agg(
        *(
            F.max(when(col("segment") == segment, col("p_value"))).alias(f"p_{segment}")
            for segment in SEGMENTS
        ),
        count_if(col("p_value") < thresholds.alpha).alias("passed"),
    )
    return (
        compute_information_values(book, frequencies, target, thresholds.strong_iv)
        .join(compute_label_correlations(book, frequencies), "rule")
        .join(p_values, "rule", "left")
        .select(
            "rule",
            *(f"p_{segment}" for segment in SEGMENTS),
            coalesce("passed", lit(0)).cast("int").alias("significant_segments"),
            "iv",
            "strong",
            "iv_rank",
            *CORRELATION_TARGETS,
        )
    )
