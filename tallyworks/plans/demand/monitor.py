"""Monitor stored ARIMA fits against new data and rerun the order search only for those that have drifted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sqrt, when

from tallyworks.models.fitting import MIN_VARIANCE
from tallyworks.plans.demand.arima import model_from_fit, select_arima
from tallyworks.plans.demand.histories import (
    Histories,
    forecast_at_step,
    explode_holdout_days,
)
from tallyworks.plans.demand.settings import DRIFT_THRESHOLD, ANOMALY_THRESHOLD
from tallyworks.runtime import materialize
from tallyworks.sources.versions import VersionedTable


def monitor_forecast_errors(
    fits_df: DataFrame,
    histories: Histories,
    unusual_above: float = ANOMALY_THRESHOLD,
    drift_above: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compare each day after training with its one-step-ahead forecast (``expected``), without refitting.

    ``z_score`` is the error divided by the fit's standard deviation, and ``drift`` is the cumulative sum of z-scores
    divided by the square root of their count. Both are standard normal under a well-specified model. ``unusual``
    flags absolute z-scores above ``unusual_above``, and ``refit_due`` stays true once absolute drift exceeds
    ``drift_above``. All four are null for a perfect fit, which has no error variance. The histories need not cover
    the training period, because each fit stores its model state.
    """
    split_df = histories.split_like(fits_df).rows
    errors = model_from_fit().later_errors(col("state"), col("test")).alias("errors")
    daily_df = explode_holdout_days(
        split_df.select(*histories.keys, "origin", "sigma2", "test", errors)
    ).dropna(subset="step")
    z_score = when(
        col("sigma2") > MIN_VARIANCE, forecast_at_step("errors") / sqrt("sigma2")
    )
    cumulative_window = (
        Window.partitionBy(*histories.keys)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_df.select(
            *histories.keys,
            *("ds", "step", "actual"),
            (col("actual") - forecast_at_step("errors")).alias("expected"),
            forecast_at_step("errors").alias("forecast_error"),
            z_score.alias("z_score"),
            (F.abs(z_score) > unusual_above).alias("unusual"),
        )
        .withColumn("drift", F.sum("z_score").over(cumulative_window) / sqrt("step"))
        .withColumn(
            "refit_due", F.max(F.abs("drift")).over(cumulative_window) > drift_above
        )
    )


def refit_drifted(
    store: VersionedTable, histories: Histories, drift_above: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Run the order search, with no holdout, for series whose stored fit has drifted or is missing.

    Upserts the new fits and publishes the result as the store's next version. Returns each fit's order, ``origin``
    and ``action`` (``kept``, ``refitted`` or ``new``). A perfect fit counts as drifted on its first forecast error,
    and a series that cannot be refitted keeps its previous fit.
    """
    keys, fits_df = list(histories.keys), store.read()
    has_drifted = coalesce("refit_due", col("forecast_error") ** 2 > MIN_VARIANCE)
    drifted_keys_df = (
        monitor_forecast_errors(fits_df, histories, drift_above=drift_above)
        .where(has_drifted)
        .select(keys)
        .distinct()
    )
    stable_keys_df = fits_df.select(keys).join(drifted_keys_df, keys, "anti")
    histories_to_fit = Histories(
        histories.rows.join(stable_keys_df, keys, "anti"), histories.keys
    )
    new_fits_df = materialize(select_arima(histories_to_fit.split_by_fraction(1.0)))
    published_df = store.read(
        store.publish(fits_df.join(new_fits_df, keys, "anti").unionByName(new_fits_df))
    )

    previous_origin = col("earlier_origin")
    action = (
        when(previous_origin.isNull(), "new")
        .when(previous_origin < col("origin"), "refitted")
        .otherwise("kept")
    )
    comparison_df = published_df.join(
        fits_df.select(*keys, col("origin").alias("earlier_origin")), keys, "left"
    )
    return comparison_df.select(
        *keys, action.alias("action"), "p", "d", "q", "n_train", "origin", "sigma2"
    )
