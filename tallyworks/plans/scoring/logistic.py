"""Logistic regression that predicts default from rule values, trained on loans before a cutoff date."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit, transform, when

from tallyworks.functions.numbers import weighted_sum
from tallyworks.plans.scoring.loans import DEFAULTED, LoanBook

TRAINING_CUTOFF = date(2024, 7, 1)
MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class DefaultModel:
    """Rule weights and intercept for the log odds of default. ``intercept`` is None if no model could be fitted."""

    weights: Mapping[str, float]
    intercept: float | None

    def probability(self) -> Column:
        return 1 / (1 + exp(-(weighted_sum(self.weights) + lit(self.intercept))))

    def as_table(self, spark: SparkSession) -> DataFrame:
        terms = {"intercept": self.intercept, **self.weights}
        return spark.createDataFrame(
            pa.table(
                {"term": list(terms), "weight": pa.array(terms.values(), pa.float64())}
            )
        )


def fit_default_model(
    book: LoanBook, trained_before: date = TRAINING_CUTOFF
) -> DefaultModel:
    """Fit by minimising summed log loss plus an L2 penalty of half the squared weights. Null rule values count as 0."""
    training = book.where(col("application_date") < trained_before).for_training()
    loan_count, bad_count = training.class_counts()
    if bad_count in (0, loan_count):
        return DefaultModel({}, None)
    # MLlib averages the loss over the loans, so the penalty is scaled down to match.
    estimator = LogisticRegression(
        labelCol=DEFAULTED,
        regParam=1 / loan_count,
        standardization=False,
        tol=1e-9,
        maxIter=MAX_ITERATIONS,
    )
    features = array_to_vector(
        transform("rule_values", lambda value: coalesce(value, lit(0.0)))
    )
    model = estimator.fit(training.rows.withColumn("features", features))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The default model has not converged after {MAX_ITERATIONS} iterations"
        )
    return DefaultModel(
        dict(zip(book.rules, model.coefficients.toArray().tolist())), model.intercept
    )


def predict_default_probabilities(
    applications: DataFrame,
    outcomes: DataFrame,
    model: DefaultModel,
    trained_before: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return each application's probability of default, label and sample role (train, test or unlabelled)."""
    scored = applications.select(
        "application_id", "application_date", model.probability().alias("probability")
    )
    labels = outcomes.where(col(DEFAULTED).isin(0, 1)).select(
        col("loan_id").alias("application_id"), col(DEFAULTED).alias("label")
    )
    role = when(col("label").isNull(), "unlabelled").when(
        col("application_date") < trained_before, "train"
    )
    return scored.join(labels.hint("merge"), "application_id", "left").select(
        "application_id",
        role.otherwise("test").alias("sample_role"),
        "label",
        "probability",
    )
