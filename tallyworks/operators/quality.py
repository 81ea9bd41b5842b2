"""Data quality checks for finished reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bround, col, inline, lit, struct

from tallyworks.functions.aggregates import MONEY, sum_measures
from tallyworks.operators.ordering import with_running_totals
from tallyworks.operators.prepare import union_by_name


def reconcile_totals(
    sources: Mapping[str, DataFrame],
    report_df: DataFrame,
    decimal_places: int | None = None,
) -> DataFrame:
    """Return one row per monetary measure, comparing its report total with its source total.

    Totals are ``balanced`` when equal, either exactly or after half-even rounding to ``decimal_places``.
    The report is read once for all measures.
    """
    source_dfs = [
        df.select(col(name).alias(f"source_{name}")) for name, df in sources.items()
    ]
    amounts_df = union_by_name([report_df.select(*sources), *source_dfs])
    total_structs = [
        struct(
            lit(name).alias("measure"),
            col(f"source_{name}").alias("source_total"),
            col(name).alias("report_total"),
        )
        for name in sources
    ]
    source_total = col("source_total")
    report_total = col("report_total")
    is_balanced = (
        source_total == report_total
        if decimal_places is None
        else bround(source_total, decimal_places)
        == bround(report_total, decimal_places)
    )
    return (
        amounts_df.agg(*sum_measures(amounts_df.columns, MONEY))
        .select(inline(array(*total_structs)))
        .withColumns(
            {"gap": (report_total - source_total).cast(MONEY), "balanced": is_balanced}
        )
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return all but the first row per key, with ``occurrence`` numbered from 2. Null keys compare equal."""
    return with_running_totals(df, keys, order_by, occurrence=lit(1)).where(
        col("occurrence") > 1
    )
