"""End-to-end credit score study pipeline, from two CSV exports to result tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyworks.operators.prepare import union_by_name
from tallyworks.plans.scoring import bands, grids, ranking, scores, significance
from tallyworks.plans.scoring.loans import DEFAULTED, LoanBook
from tallyworks.runtime import run_concurrently, materialize, resolve_output_dir
from tallyworks.sources.tables import write_table


def run_score_study(
    spark: SparkSession,
    applications_csv: str,
    outcomes_csv: str,
    output_dir: str,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Write the ten result tables, overwriting any previous output, and return their row counts.

    The CSV files are parsed and joined once, then staged as a columnar table in shared storage so that
    each result benefits from column pruning.
    """
    parsed_book = LoanBook.read_csv(spark, applications_csv, outcomes_csv, line_breaks)
    book = LoanBook(
        write_table(parsed_book.rows, resolve_output_dir(spark), "loan_book")
    )
    frequencies, score_aggregates = run_concurrently(
        spark,
        lambda: materialize(book.frequencies("is_first", DEFAULTED)),
        lambda: grids.aggregate_by_score(book),
    )
    test_results = significance.run_significance_tests(
        significance.summarise_categories(frequencies)
    )
    builders = {
        "score_histogram": lambda: scores.compute_histogram(book),
        "score_band_analysis": lambda: bands.compute_band_metrics(book),
        "score_correlations": lambda: scores.compute_correlation_matrix(book),
        "score_grid_declined": lambda: grids.build_declined_grid(score_aggregates),
        "score_grid_first_loans": lambda: grids.build_first_loan_grid(score_aggregates),
        "rule_value_metrics": lambda: bands.compute_metrics_by_rule_value(
            book.where(~col("is_first"))
        ),
        "rule_screening": lambda: significance.screen_rules(book, test_results),
        "rule_woe": lambda: ranking.build_woe_table(book, frequencies),
        "rule_information_value": lambda: ranking.compute_information_values(
            book, frequencies
        ),
        "rule_target_correlation": lambda: ranking.get_top_correlated(book),
    }

    def write_result(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return write_table(build(), output_dir, name).agg(
            lit(name).alias("result_name"), count("*").alias("row_count")
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(write_result, *item) for item in builders.items())
        )
    )
