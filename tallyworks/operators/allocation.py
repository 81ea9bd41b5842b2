"""Group shares and pro rata allocation of pooled amounts.

Totals are aggregated and joined back rather than computed with a window over the group: a group is
often a whole organisation or the whole table, which a window would send to a single task. Each
operator therefore reads its input twice, so materialise expensive inputs first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyworks.functions.numbers import ratio
from tallyworks.operators.joins import join_null_safe


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, or global aggregates if there are no keys. Null keys form a group."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if keys:
        return join_null_safe(df, df.groupBy(*keys).agg(*agg_exprs), keys, "left")
    return (
        df.withColumn("_totals", df.agg(struct(*agg_exprs)).scalar())
        .select("*", "_totals.*")
        .drop("_totals")
    )


def with_share(
    df: DataFrame, weight: str, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the group or global total weight; null where that total is 0."""
    with_totals_df = with_group_aggregates(df, keys, _weight=F.sum(weight))
    return with_totals_df.withColumn(
        output_col, ratio(col(weight), col("_weight"))
    ).drop("_weight")


def reallocate(
    df: DataFrame,
    weights: dict[str, str],
    keys: Sequence[str] = (),
    across_groups: Sequence[str] = (),
) -> DataFrame:
    """Replace each amount with the row's pro rata share of its group total.

    ``weights`` maps each amount column to its weight column. Amounts in ``across_groups`` are pooled
    across all groups using the same aggregation, which assumes there are few groups. Totals are preserved,
    except that a pool whose weights sum to 0 is not allocated.
    """
    aggregates, allocations = {}, {}
    for amount, weight in weights.items():
        for total_col, source_col in (
            (f"_pool_{amount}", amount),
            (f"_weight_{amount}", weight),
        ):
            aggregates[total_col] = (
                F.sum(F.sum(source_col)).over(Window.partitionBy())
                if amount in across_groups
                else F.sum(source_col)
            )
        share = ratio(col(weight), col(f"_weight_{amount}"))
        allocations[amount] = coalesce(share * col(f"_pool_{amount}"), lit(0.0))
    return (
        with_group_aggregates(df, keys, **aggregates)
        .withColumns(allocations)
        .drop(*aggregates)
    )


def allocate_unattributed(
    df: DataFrame, amount: str, weight: str, unattributed: Column, share: str
) -> DataFrame:
    """Add each row's ``share`` of the ``unattributed`` total to its amount, and drop the unattributed rows.

    The dropped rows' weight stays in the denominator, so their share of the pool is not allocated.
    """
    with_totals_df = with_group_aggregates(
        df, _weight=F.sum(weight), _pool=F.sum(when(unattributed, col(amount)))
    )
    return (
        with_totals_df.where(~unattributed.eqNullSafe(True))
        .withColumn(share, coalesce(ratio(col(weight), col("_weight")), lit(0.0)))
        .withColumn(amount, col(amount) + col(share) * coalesce("_pool", lit(0)))
        .drop("_weight", "_pool")
    )
