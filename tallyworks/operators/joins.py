"""Join helpers with no built-in Spark equivalent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    datediff,
    explode,
    when,
)

from tallyworks.period import Period


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Each key column appears once in the result."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    )
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined_df.drop(*key_aliases.values())


def build_as_of_calendar(
    events_df: DataFrame,
    event_date_col: str,
    period: Period,
    date_col: str,
    tolerance: int | None = None,
) -> DataFrame:
    """Map each date in the period (``date_col``) to the latest ``event_date_col`` on or before it.

    The event date is null if there is none, or none within ``tolerance`` days. Only distinct dates are
    collected, so the work after the scan is bounded by the number of days. Joining on the result turns an
    as-of lookup into an equi-join.
    """
    calendar_df = events_df.agg(collect_set(event_date_col).alias("dates")).select(
        "dates", explode(period.each_day()).alias(date_col)
    )
    latest_date = array_max(
        F.filter("dates", lambda event_date: event_date <= col(date_col))
    )
    if tolerance is not None:
        latest_date = when(datediff(date_col, latest_date) <= tolerance, latest_date)
    return calendar_df.select(date_col, latest_date.alias(event_date_col))


def enrich_from_lookup(
    facts_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left join a lookup table with one row per key. For overlapping columns, the lookup only fills nulls."""
    lookup_aliases = {
        name: f"_lookup_{name}"
        for name in lookup_df.columns
        if name != key and name in facts_df.columns
    }
    joined_df = facts_df.join(lookup_df.withColumnsRenamed(lookup_aliases), key, "left")
    return joined_df.withColumns(
        {name: coalesce(name, alias) for name, alias in lookup_aliases.items()}
    ).drop(*lookup_aliases.values())
