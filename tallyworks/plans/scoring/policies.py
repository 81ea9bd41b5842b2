"""Lending policies learned from the rules: a sequence of decline rules, and a small decision tree.

Each step runs one aggregation over the labelled loans. Only the rules selected at each step are
collected to the driver.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit, struct, when

from tallyworks.functions.aggregates import UNITS, sum_measures
from tallyworks.plans.scoring.loans import CLASS_COUNTS, DEFAULTED, LoanBook

DECLINE_STEPS_SCHEMA = pa.schema(
    {
        "round_no": pa.int32(),
        "rule": pa.string(),
        "declined_count": pa.int64(),
        "declined_bad": pa.int64(),
        "remaining_count": pa.int64(),
        "remaining_default_rate": pa.float64(),
    }
)


class Branch(NamedTuple):
    """One side of a split. Null rule values count as 0."""

    rule: str
    threshold: int
    above: bool

    def __str__(self) -> str:
        return f"{self.rule}{'>' if self.above else '<='}{self.threshold}"

    def holds(self, book: LoanBook) -> Column:
        return (coalesce(book.column(self.rule), lit(0)) > self.threshold) == self.above


Path = tuple[Branch, ...]


def select_decline_rules(book: LoanBook, max_rules: int = 10) -> DataFrame:
    """Select decline rules greedily, evaluating each only on loans not declined by earlier rules.

    A rule fires when its value is above 0. Each step selects the rule with the most excess defaults:
    actual defaults among the loans it fires on, minus those expected at the current default rate.
    """
    remaining = book.for_training()
    loan_count, bad_count = remaining.class_counts()
    steps = []
    while len(steps) < max_rules:
        best = (
            remaining.unpivoted(DEFAULTED)
            .where(col("category") > 0)
            .groupBy("rule_no")
            .agg(*sum_measures(CLASS_COUNTS, UNITS))
            .withColumn(
                "excess",
                _scaled_excess_defaults(
                    col("loans"), col("bad"), lit(loan_count), lit(bad_count)
                ),
            )
            .orderBy(desc("excess"), "rule_no")
            .first()
        )
        if best is None or best.excess <= 0:
            break
        rule = book.rules[best.rule_no]
        loan_count = loan_count - best.loans
        bad_count = bad_count - best.bad
        steps.append(
            dict(
                zip(
                    DECLINE_STEPS_SCHEMA.names,
                    (
                        len(steps) + 1,
                        rule,
                        best.loans,
                        best.bad,
                        loan_count,
                        bad_count / loan_count,
                    ),
                )
            )
        )
        remaining = remaining.where(Branch(rule, 0, above=False).holds(book))
    return book.rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(steps, DECLINE_STEPS_SCHEMA)
    )


def fit_rule_tree(book: LoanBook, max_depth: int = 4, min_leaf: int = 100) -> DataFrame:
    """Fit a binary decision tree for default using Gini impurity, and return one row per leaf.

    All nodes at a given depth are split in one pass. Every value of every rule is evaluated as a
    threshold, so splits are exact rather than approximated from a sample.
    """
    training = book.for_training()
    leaves: list[Path] = []
    frontier: list[Path] = [()]
    while frontier and len(frontier[0]) < max_depth:
        splits = {
            split.node: split
            for split in _find_best_splits(training, frontier, min_leaf).collect()
        }
        leaves += [path for node, path in enumerate(frontier) if node not in splits]
        frontier = [
            (*frontier[node], Branch(book.rules[split.rule_no], split.threshold, above))
            for node, split in sorted(splits.items())
            for above in (False, True)
        ]
    leaves += frontier
    leaf_names = lit([" AND ".join(map(str, path)) for path in leaves])
    return (
        training.rows.groupBy(_node_index(training, leaves))
        .agg(*sum_measures(CLASS_COUNTS, UNITS))
        .select(
            leaf_names[col("node")].alias("leaf_path"),
            col("loans").alias("loan_count"),
            col("bad").alias("bad_count"),
            (col("bad") / col("loans")).alias("default_rate"),
        )
    )


def _scaled_excess_defaults(
    loan_count: Column, bad_count: Column, total_loans: Column, total_bad: Column
) -> Column:
    """Return a group's actual minus expected defaults, scaled by ``total_loans`` to an integer so ties are exact."""
    dtype = "decimal(18,0)"
    return bad_count.cast(dtype) * total_loans.cast(dtype) - loan_count.cast(
        dtype
    ) * total_bad.cast(dtype)


def _node_index(book: LoanBook, paths: list[Path]) -> Column:
    """Return the index of the path that a loan matches, or null if none matches."""
    conditions = (
        reduce(and_, (branch.holds(book) for branch in path), lit(True))
        for path in paths
    )
    return coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions))
    ).alias("node")


def _find_best_splits(book: LoanBook, paths: list[Path], min_leaf: int) -> DataFrame:
    """Find the rule and threshold that most reduce each node's impurity, omitting nodes no valid split improves."""
    book_with_nodes = LoanBook(
        book.rows.select("*", _node_index(book, paths)).dropna(subset="node"),
        book.rules,
    )
    running_window = Window.partitionBy("node", "rule_no").orderBy("threshold")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = [
        F.sum(name).over(window)
        for window in (running_window, full_window)
        for name in CLASS_COUNTS
    ]
    left = col("left")
    right = col("right")
    excess = col("excess")
    # Within a node, the impurity decrease is proportional to excess^2 / (left * right).
    candidate = struct(
        (-(excess**2) / left / right).alias("change"), "rule_no", "threshold"
    )
    return (
        book_with_nodes.unpivoted("node", DEFAULTED)
        .groupBy("node", "rule_no", coalesce("category", lit(0)).alias("threshold"))
        .agg(*sum_measures(CLASS_COUNTS, UNITS))
        .withColumns(
            {
                "left": sums[0],
                "right": sums[2] - sums[0],
                "excess": _scaled_excess_defaults(*sums).cast("double"),
            }
        )
        .where((least(left, right) >= min_leaf) & (excess != 0))
        .groupBy("node")
        .agg(F.min(candidate).alias("best"))
        .select("node", "best.rule_no", "best.threshold")
    )
