"""Ranks and running sums over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tallyworks.operators.joins import join_null_safe
from tallyworks.runtime import materialize


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], **values: Column
) -> DataFrame:
    """Add a running total of each value in ``order_by`` order, per group or over the whole DataFrame.

    A plain window sends a whole group to one task. Instead, rows are range-partitioned, summed within
    each partition, and offset by the group's totals from preceding partitions. The partitions are
    checkpointed because their boundaries are sampled and both passes must see the same ones.
    Values must not be null, and ``order_by`` should leave no ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = ["_slice", *keys]
    offset_cols = {name: f"_carried_{name}" for name in values}

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(
            *(
                F.sum(values[name]).alias(offset_col)
                for name, offset_col in offset_cols.items()
            )
        )
        .withColumns(
            {
                offset_col: F.sum(offset_col).over(preceding_window)
                for offset_col in offset_cols.values()
            }
        )
        .dropna(subset=list(offset_cols.values()))
    )
    # Safe to broadcast: each partition boundary splits at most one group, so there are fewer offsets than partitions.
    joined_df = join_null_safe(
        partitioned_df, broadcast(offsets_df), partition_keys, "left"
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(values[name]).over(running_window) + coalesce(offset_col, lit(0))
        for name, offset_col in offset_cols.items()
    }
    return joined_df.withColumns(running_totals).drop("_slice", *offset_cols.values())


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, ranked from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate to the latest row per key by ``recency_cols`` (nulls are oldest), adding any ``extra_aggs``.

    Partial aggregation reduces the rows before the shuffle, so keys with many versions do not cause skew.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *recency_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*recency_cols, *other_cols)).alias("_row"), *extra_aggs
    )
    return latest_df.select("*", "_row.*").drop("_row")
