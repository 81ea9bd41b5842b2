"""Point-in-time borrower features for scoring repeat loans, as of each application date.

Each outcome produces deltas to its borrower's totals, effective on the day after the decision, the day it leaves
the recency window, and the day its label matures. Deltas are aggregated by day, so a borrower's timeline has at most
one row per day regardless of their outcome count. Each application is joined to the running totals for its date.
This avoids joining applications to every earlier outcome and prevents leakage of future data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from tallyworks.functions.aggregates import REAL, UNITS, sum_typed_columns
from tallyworks.functions.arrays import array_sum
from tallyworks.functions.numbers import finite
from tallyworks.operators.prepare import fill_zero, union_by_name
from tallyworks.plans.scoring.loans import DEFAULTED, is_issued
from tallyworks.runtime import prepare_for_skew_join, materialize

RECENT_DAYS = 90
# Default is observed over this many days from disbursement, so the label is unknown until they have passed.
MATURITY_DAYS = 75
DECISION_MEASURES = {
    "prior_decisions": UNITS,
    "recent_decisions": UNITS,
    "prior_loans": UNITS,
    "prior_borrowed": REAL,
}
MATURITY_MEASURES = {"matured_loans": UNITS, "known_defaults": UNITS}
HISTORY_MEASURES = DECISION_MEASURES | MATURITY_MEASURES


def build_borrower_histories(
    applications: DataFrame,
    outcomes: DataFrame,
    recent_days: int = RECENT_DAYS,
    maturity_days: int = MATURITY_DAYS,
) -> DataFrame:
    """Return one row per application, aggregating the borrower's other outcomes decided before the application date.

    The borrower is identified by the ``user_id`` of the application's own outcome; without one the history is empty.
    Outcomes need a ``decided_at`` to be included, but not a matching application. An application's own outcome is
    always excluded, even if it is dated before the application.
    """
    deltas = _outcome_deltas(recent_days, maturity_days)
    applicants = materialize(
        applications.join(
            outcomes, col("application_id") == col("loan_id"), "left"
        ).select(
            *("application_id", "user_id", col("application_date").alias("day")),
            F.filter(
                deltas, lambda delta: delta["day"] <= col("application_date")
            ).alias("own"),
        )
    )
    events = union_by_name(
        [
            outcomes.select("user_id", inline(deltas)),
            applicants.select("user_id", "day"),
        ]
    )
    histories = fill_zero(
        applicants.join(
            prepare_for_skew_join(_build_timelines(events)), ["user_id", "day"], "left"
        ),
        HISTORY_MEASURES,
    )

    totals_excluding_own = {
        name: (col(name) - array_sum(col("own")[name]).cast(dtype))
        for name, dtype in HISTORY_MEASURES.items()
    }
    is_own_loan = array_contains("own.loan_day", col("latest_loan"))
    prior_loan_date = when(is_own_loan, col("second_latest_loan")).otherwise(
        col("latest_loan")
    )
    return histories.withColumns(totals_excluding_own).select(
        "application_id",
        "user_id",
        *DECISION_MEASURES,
        datediff("day", prior_loan_date).alias("days_since_loan"),
        *MATURITY_MEASURES,
    )


def _outcome_deltas(recent_days: int, maturity_days: int) -> Column:
    """Build an outcome's deltas to ``HISTORY_MEASURES``, each with its effective ``day`` (null if it never applies)."""

    def build_delta(
        day: Column, loan_day: Column | None = None, **amounts: Column | int
    ) -> Column:
        fields = (
            lit(amounts.get(name, 0)).cast(dtype).alias(name)
            for name, dtype in HISTORY_MEASURES.items()
        )
        return struct(
            day.alias("day"), lit(loan_day).cast("date").alias("loan_day"), *fields
        )

    decision_date = when(col("user_id").isNotNull(), to_date("decided_at"))
    is_loan = is_issued()
    effective_date = date_add(decision_date, 1)
    maturity_date = date_add(to_date("issued_at"), maturity_days + 1)
    borrowed = coalesce(when(is_loan, finite(col("main_debt"))), lit(0.0))
    decision_amounts = {
        "prior_decisions": 1,
        "recent_decisions": 1,
        "prior_loans": is_loan,
        "prior_borrowed": borrowed,
    }
    can_mature = (
        is_loan
        & col(DEFAULTED).isin(0, 1)
        & effective_date.isNotNull()
        & maturity_date.isNotNull()
    )
    maturity_amounts = {"matured_loans": 1, "known_defaults": col(DEFAULTED)}
    return array(
        build_delta(effective_date, when(is_loan, decision_date), **decision_amounts),
        build_delta(date_add(effective_date, recent_days), recent_decisions=-1),
        build_delta(
            when(can_mature, greatest(effective_date, maturity_date)),
            **maturity_amounts,
        ),
    )


def _build_timelines(deltas: DataFrame) -> DataFrame:
    """Compute running totals and the decision dates of the two latest loans, per borrower and day."""
    borrower_window = Window.partitionBy("user_id").orderBy("day")
    running_window, preceding_window = (
        borrower_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    second_latest = when(col("prior_loans") > 1, col("loan_day")).when(
        col("prior_loans") == 1, col("previous")
    )
    loan_days = {
        "latest_loan": F.max("loan_day").over(running_window),
        "second_latest_loan": F.max(second_latest).over(running_window),
    }
    return (
        deltas.dropna(subset=["user_id", "day"])
        .groupBy("user_id", "day")
        .agg(*sum_typed_columns(HISTORY_MEASURES), F.max("loan_day").alias("loan_day"))
        .withColumn("previous", F.max("loan_day").over(preceding_window))
        .withColumns(
            loan_days
            | {name: F.sum(name).over(running_window) for name in HISTORY_MEASURES}
        )
        .drop("loan_day", "previous")
    )
