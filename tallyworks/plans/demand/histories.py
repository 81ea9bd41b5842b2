"""Demand histories in the models' input format (one row per series), and time-based train/test splits."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
)

from tallyworks.functions.arrays import has_variation
from tallyworks.operators.series import train_split_index, pack_series
from tallyworks.plans.demand.settings import (
    HORIZON,
    MIN_TRAINING_DAYS,
    SKIPPED_DAYS,
    TRAIN_FRACTION,
)
from tallyworks.runtime import repartition_for_compute


@dataclass(frozen=True)
class Split:
    """One row per series with ``train`` and ``test`` arrays, the size ``n_train`` and last training date ``origin``."""

    rows: DataFrame
    keys: tuple[str, ...]

    def varying(self) -> "Split":
        """Drop series whose training values are constant."""
        return replace(self, rows=self.rows.where(has_variation(col("train"))))


@dataclass(frozen=True)
class Histories:
    """One row per series with its ``first_day``, length ``n`` and gap-filled ``values``."""

    rows: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(cls, daily_df: DataFrame, keys: Sequence[str]) -> "Histories":
        """Build histories from ``ds`` and ``y`` columns. Expects at most one row per series and day."""
        return cls(pack_series(daily_df, keys), tuple(keys))

    @classmethod
    def for_fitting(cls, daily_df: DataFrame, keys: Sequence[str]) -> "Histories":
        """Build histories like ``of``, using one shuffle to group the series and distribute them across all cores."""
        return cls.of(repartition_for_compute(daily_df, *keys), keys)

    def hold_out(
        self, holdout_days: int = HORIZON, min_training_days: int = MIN_TRAINING_DAYS
    ) -> Split:
        """Use each series' last ``holdout_days`` as the test set. Series with too few training days are dropped."""
        return self._split(0, col("n") - holdout_days, min_training_days)

    def split_by_fraction(
        self,
        train_fraction: float = TRAIN_FRACTION,
        skip_days: int = SKIPPED_DAYS,
        min_training_days: int = MIN_TRAINING_DAYS,
    ) -> Split:
        """Split each series at ``train_fraction``, excluding its first ``skip_days`` from the training set."""
        return self._split(
            skip_days, train_split_index(col("n"), train_fraction), min_training_days
        )

    def split_like(self, fits_df: DataFrame) -> Split:
        """Join each fit to its series, with ``n_train`` days through ``origin`` as train and later days as test.

        Days between the origin and the series' first day are zero-filled, like any other day without sales.
        """
        days_through_origin = datediff("origin", "first_day") + 1
        split_index = greatest(days_through_origin, lit(0))
        start_index = greatest(days_through_origin - col("n_train").cast("int"), lit(0))
        split_cols = {
            "train": F.slice("values", start_index + 1, split_index - start_index),
            "test": concat(
                array_repeat(lit(0), -days_through_origin),
                F.slice("values", split_index + 1, col("n")),
            ),
        }
        split_df = fits_df.join(self.rows, list(self.keys)).withColumns(split_cols)
        return Split(split_df.drop("first_day", "n", "values"), self.keys)

    def _split(
        self, skip_days: int, split_index: Column, min_training_days: int
    ) -> Split:
        split_df = self.rows.where(split_index - skip_days >= min_training_days).select(
            *self.keys,
            (split_index - skip_days).cast("bigint").alias("n_train"),
            date_add("first_day", split_index - 1).alias("origin"),
            F.slice(
                "values", skip_days + 1, greatest(split_index - skip_days, lit(0))
            ).alias("train"),
            F.slice("values", greatest(split_index, lit(0)) + 1, col("n")).alias(
                "test"
            ),
        )
        return Split(split_df, self.keys)


def explode_holdout_days(split_df: DataFrame) -> DataFrame:
    """Explode a split into one row per series and test day, with a 1-based ``step``, ``ds`` and ``actual``."""
    holdout_df = split_df.select(
        "*", posexplode_outer("test").alias("step", "actual")
    ).withColumn("step", col("step") + 1)
    return holdout_df.withColumn("ds", date_add("origin", "step")).drop("train", "test")


def explode_future_days(series_df: DataFrame, steps: int) -> DataFrame:
    """Explode each series into one row per forecast day after it ends, with a 1-based ``step`` and ``ds``."""
    future_df = series_df.withColumn("step", explode(sequence(lit(1), lit(steps))))
    return future_df.withColumn("ds", date_add("first_day", col("n") + col("step") - 1))


def forecast_at_step(forecast_col: str) -> Column:
    """Return the element of a forecast array at the row's ``step``."""
    return get(forecast_col, col("step") - 1)
