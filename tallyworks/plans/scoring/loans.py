"""The loan book: applications left-joined to their outcomes."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    lit,
    posexplode_outer,
    split,
    when,
)

from tallyworks.functions.aggregates import UNITS, sum_measures
from tallyworks.functions.text import is_one_of
from tallyworks.operators.prepare import (
    count_combinations,
    nan_to_null,
    quote_identifiers,
)
from tallyworks.runtime import materialize
from tallyworks.sources.csv_files import read_csv
from tallyworks.sources.schemas import RULES, SCHEMAS
from tallyworks.sources.tables import read_table

# Statuses of a disbursed loan.
ISSUED_STATUSES = ("LoanIssued", "LoanReturned")
# Loan performance labels: first payment default, two yield ratios, and default.
LABELS = ("fpd_30", "surplus_60", "ltv_60", "dpd_20_75")
FIRST_PAYMENT_MISSED = "fpd_30"
DEFAULTED = "dpd_20_75"
CLASS_COUNTS = {"loans": "1", "bad": DEFAULTED}
SEGMENTS = ("all", "first", "repeat")


def is_issued() -> Column:
    return is_one_of(col("loan_status"), ISSUED_STATUSES)


def mask_labels(outcomes: DataFrame) -> DataFrame:
    """Flag issued loans and set labels to null for unissued loans, which have no performance to measure."""
    return nan_to_null(outcomes).select(
        "loan_id",
        "loan_status",
        is_issued().cast("int").alias("is_issued"),
        *(when(is_issued(), col(label)).alias(label) for label in LABELS),
    )


def explode_segments(df: DataFrame) -> DataFrame:
    """Explode each row into two ``segment`` rows: 'all', and either 'first' or 'repeat' based on ``is_first``."""
    segment = when(col("is_first"), "first").otherwise("repeat")
    return df.withColumn("segment", explode(array(lit("all"), segment))).drop(
        "is_first"
    )


@dataclass(frozen=True)
class LoanBook:
    """One row per application, with the results of ``rules`` packed into the ``rule_values`` array.

    Using one array instead of 170 columns halves the join's shuffle size and keeps later steps within
    whole-stage code generation. Rules are grouped by index, ``rule_no``, and mapped to names at the end.
    """

    rows: DataFrame
    rules: tuple[str, ...] = RULES

    @classmethod
    def of(
        cls, applications: DataFrame, outcomes: DataFrame, rules: Sequence[str] = RULES
    ) -> "LoanBook":
        """Join applications to outcomes. ``is_issued`` is null without an outcome; ``is_first`` is false if unknown."""
        non_rule_cols = [name for name in applications.columns if name not in rules]
        packed = applications.selectExpr(
            *quote_identifiers(non_rule_cols),
            f"array({', '.join(quote_identifiers(rules))}) as rule_values",
        )
        flagged_outcomes = nan_to_null(outcomes).withColumn(
            "is_issued", is_issued().cast("int")
        )
        # Force a sort-merge join, since both tables grow with the business. The planner estimates an array
        # as one element, so without the hint it would broadcast gigabytes of applications.
        joined = packed.join(
            flagged_outcomes.hint("merge"),
            col("application_id") == col("loan_id"),
            "left",
        )
        return cls(
            joined.withColumn("is_first", col("loan_serial").eqNullSafe(0)),
            tuple(rules),
        )

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, rules: Sequence[str] = RULES
    ) -> "LoanBook":
        return cls.of(
            read_table(spark, data_dir, "applications"),
            read_table(spark, data_dir, "outcomes"),
            rules,
        )

    @classmethod
    def read_csv(
        cls,
        spark: SparkSession,
        applications_path: str,
        outcomes_path: str,
        line_breaks: bool | None = None,
    ) -> "LoanBook":
        """Read a loan book from two CSV exports, each with a leading unnamed index column."""
        return cls.of(
            read_csv(spark, applications_path, SCHEMAS["applications"], index=True),
            read_csv(
                spark,
                outcomes_path,
                SCHEMAS["outcomes"],
                index=True,
                line_breaks=line_breaks,
            ),
        )

    def flat_rows(self) -> DataFrame:
        """Return the columns of both tables, with the rule values as a comma-separated string."""
        rule_values_csv = array_join(
            col("rule_values").cast("array<string>"), ",", ""
        ).alias("rule_values")
        return self.rows.select(
            "application_id",
            "application_date",
            rule_values_csv,
            "score",
            *SCHEMAS["outcomes"].names,
        )

    def where(self, condition: Column) -> "LoanBook":
        return replace(self, rows=self.rows.where(condition))

    def for_training(self) -> "LoanBook":
        """Return the rule values and default label of labelled loans, materialised for repeated passes."""
        labelled = self.rows.where(col(DEFAULTED).isin(0, 1)).select(
            "rule_values", DEFAULTED
        )
        return replace(self, rows=materialize(labelled))

    def class_counts(self) -> tuple[int, int]:
        """Return the total and defaulted loan counts."""
        return tuple(self.rows.agg(*sum_measures(CLASS_COUNTS, UNITS)).first())

    def with_features(self, columns: Sequence[str]) -> "LoanBook":
        """Append numeric columns to ``rule_values`` so they are treated as rules."""
        features = array(*(col(name).cast("double") for name in columns))
        values = concat(col("rule_values").cast("array<double>"), features)
        return LoanBook(
            self.rows.withColumn("rule_values", values), (*self.rules, *columns)
        )

    def column(self, name: str) -> Column:
        """Look up a rule value or a regular column by name."""
        return (
            col("rule_values")[self.rules.index(name)]
            if name in self.rules
            else col(name)
        )

    def unpivoted(self, *id_cols: str) -> DataFrame:
        """Unpivot to one row per application and rule, with ``id_cols``, ``rule_no`` and the value as ``category``."""
        return self.rows.select(
            *id_cols, posexplode_outer("rule_values").alias("rule_no", "category")
        )

    def frequencies(self, *by: str) -> DataFrame:
        """Count applications as ``n``, grouped by rule, non-null rule value and the ``by`` columns.

        All rule statistics share this single scan of the loan book. Counts are aggregated map-side,
        and the result size depends on the number of rules and values, not applications.
        """
        return count_combinations(
            self.unpivoted(*by).where(col("category").isNotNull()), often_null=by
        )

    def rule_numbers(self) -> DataFrame:
        """Return every ``rule_no``, so results can include rules whose values are all null."""
        return self.rows.sparkSession.range(0, len(self.rules), 1, 1).select(
            col("id").cast("int").alias("rule_no")
        )

    def rule_name(self) -> Column:
        """Map ``rule_no`` to the rule name, aliased as ``rule``."""
        return split(lit("\n".join(self.rules)), "\n")[col("rule_no")].alias("rule")
