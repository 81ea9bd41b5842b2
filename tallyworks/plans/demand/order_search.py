"""Grid search for each series' ARIMA order, with one Spark pass per total lag count (p + q).

Multiple passes are needed because each order is warm-started from lower-order fits. The series are materialized
once. Each pass stores only parameters and log-likelihoods, about 200 bytes per fit regardless of series length,
and uses a single shuffle to co-locate each series with the lower-order fits it needs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    expr,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallyworks.functions.arrays import array_diff
from tallyworks.models.arima import WARM_START_LAG_OFFSETS, warm_start_arima
from tallyworks.models.unit_root import dickey_fuller
from tallyworks.operators.prepare import union_by_name
from tallyworks.plans.demand.diagnostics import information_criteria
from tallyworks.plans.demand.histories import Split
from tallyworks.plans.demand.settings import ADF_CRITICAL_VALUE
from tallyworks.runtime import get_compute_partition_count, materialize

WARM_START_SCHEMA = "struct<p: int, q: int, parameters: array<double>>"


@dataclass(frozen=True)
class OrderSearch:
    """Search results: non-constant ``series`` with differencing order ``d``, and ``fits`` per series, ``p`` and ``q``."""

    keys: tuple[str, ...]
    series: DataFrame
    fits: DataFrame

    @classmethod
    def of(cls, split: Split, max_p: int, max_q: int) -> "OrderSearch":
        """Run the grid search, differencing each series until the ADF test finds it stationary, at most twice."""
        split_df = split.varying().rows
        n_partitions = get_compute_partition_count(split_df.sparkSession)
        # Each pass waits for its slowest task, so partition round-robin rather than by hash to limit skew.
        partition_id = pmod(
            monotonically_increasing_id() + spark_partition_id(), lit(n_partitions)
        ).cast("int")
        series_df = materialize(
            split_df.withColumns(
                {"d": _select_differencing_order(col("train")), "task": partition_id}
            )
        )

        grid = list(product(range(max_p + 1), range(max_q + 1)))
        pass_dfs = []
        for total_lags in range(1, max(max_p + max_q, 1) + 1):
            if pass_dfs:
                pass_dfs[-1] = materialize(pass_dfs[-1])
            # White noise (p = q = 0) needs no optimisation, so it runs in the same pass as the orders it warm-starts.
            orders = [(p, q) for p, q in grid if max(p + q, 1) == total_lags]
            warm_start_df = _with_lower_order_fits(
                series_df, split.keys, pass_dfs, orders, n_partitions
            )
            pass_dfs.append(
                _fit_orders(warm_start_df, split.keys, orders, max_p, max_q)
            )
        return cls(
            split.keys, series_df.drop("task"), union_by_name(pass_dfs).drop("task")
        )

    def chosen(self) -> DataFrame:
        """Return each series' lowest-AIC order and parameters, with all candidate log-likelihoods in ``orders``.

        No order has a lower likelihood than one nested within it. AIC ties go to the smaller order.
        """
        scored_df = with_information_criteria(
            self.fits.select("*", "fit.log_likelihood")
        )
        sort_key = when(col("aic").isNotNull(), struct("aic", col("p") + col("q"), "p"))
        candidate = struct(
            "n_train", "p", "d", "q", col("fit").dropFields("parameters").alias("fit")
        )
        best_fits_df = scored_df.groupBy(*self.keys).agg(
            min_by(candidate, sort_key).alias("best"),
            sort_array(collect_list(struct("p", "q", "log_likelihood"))).alias(
                "orders"
            ),
        )
        return (
            best_fits_df.dropna(subset="best")
            .select(*self.keys, "best.*", "best.fit.*", "orders")
            .drop("fit")
        )


def with_information_criteria(fits_df: DataFrame) -> DataFrame:
    """Add ``n_obs``, ``aic``, ``bic`` and ``n_params`` (counting coefficients, variance, and the mean if ``d`` is 0)."""
    n_obs = col("n_train") - col("d")
    n_params = expr("p + q + 1 + int(d = 0)")
    criteria = information_criteria(col("log_likelihood"), n_params, n_obs)
    return fits_df.withColumns({"n_obs": n_obs, "n_params": n_params, **criteria})


def _with_lower_order_fits(
    series_df: DataFrame,
    keys: Sequence[str],
    pass_dfs: list[DataFrame],
    orders: list[tuple[int, int]],
    n_partitions: int,
) -> DataFrame:
    """Co-locate each series, in its assigned partition, with the ``smaller`` fits needed to warm-start ``orders``."""
    required_orders = {
        (p - p_offset, q - q_offset)
        for p, q in orders
        for p_offset, q_offset in WARM_START_LAG_OFFSETS
    }
    is_required = array_contains(
        _order_array(sorted(required_orders)), struct("p", "q")
    )
    lower_order_dfs = (
        fits_df.where(is_required).select(
            "task", *keys, struct("p", "q", "fit.parameters").alias("smaller")
        )
        for fits_df in pass_dfs
    )
    train_df = series_df.select(
        "task",
        *keys,
        struct("n_train", "d", "train").alias("series"),
        lit(None).cast(WARM_START_SCHEMA).alias("smaller"),
    )
    grouped = (
        union_by_name([train_df, *lower_order_dfs])
        .repartitionById(n_partitions, "task")
        .groupBy("task", *keys)
    )
    return grouped.agg(
        first("series", ignorenulls=True).alias("series"),
        collect_list("smaller").alias("smaller"),
    )


def _fit_orders(
    series_df: DataFrame,
    keys: Sequence[str],
    orders: list[tuple[int, int]],
    max_p: int,
    max_q: int,
) -> DataFrame:
    def get_start_params(p_offset: int, q_offset: int) -> Column:
        p, q = f"(p - {p_offset})", f"(q - {q_offset})"
        lookup_sql = (
            f"get(filter(smaller, fit -> fit.p = {p} and fit.q = {q}), 0).parameters"
        )
        return expr(
            f"if({p} = 0 and {q} = 0, array_repeat(0D, {1 + max_p + max_q}), {lookup_sql})"
        )

    order = col("p"), col("series.d"), col("q")
    fit = warm_start_arima(
        col("series.train"),
        order,
        [get_start_params(*offsets) for offsets in WARM_START_LAG_OFFSETS],
        max_p,
        max_q,
    )
    candidates_df = series_df.select("*", inline(_order_array(orders)))
    return candidates_df.select(
        "task", *keys, "series.n_train", "p", "series.d", "q", fit.alias("fit")
    )


def _order_array(orders: list[tuple[int, int]]) -> Column:
    return expr(f"array({', '.join(f'struct({p} as p, {q} as q)' for p, q in orders)})")


def _select_differencing_order(values: Column) -> Column:
    levels = values.cast("array<double>")
    is_stationary, is_diff_stationary = (
        dickey_fuller(series)["statistic"] < ADF_CRITICAL_VALUE
        for series in (levels, array_diff(levels))
    )
    return when(is_stationary, 0).when(is_diff_stationary, 1).otherwise(2)
