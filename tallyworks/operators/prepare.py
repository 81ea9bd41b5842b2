"""DataFrame preparation: schema conformance, null handling, unions and counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import StructType

from tallyworks.functions.text import is_one_of


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Backtick-quote column names for use as SQL identifiers."""
    return [f"`{name}`" for name in names]


def get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    renames: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Select and cast the schema's columns, in order. Missing columns are null, or raise an error if ``strict``."""
    df = df.withColumnsRenamed(dict(renames)) if renames else df
    existing_cols = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if strict or name in existing_cols else "null"
        for name in schema
    }
    return df.selectExpr(
        *(
            f"cast({source_exprs[name]} as {data_type}) as `{name}`"
            for name, data_type in schema.items()
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so that aggregates skip it."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: expr(f"if(isnan(`{name}`), null, `{name}`)") for name in float_cols}
    )


def fill_zero(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Replace null measures with 0. Unlike ``fillna``, this preserves NaN."""
    return df.withColumns({name: expr(f"coalesce(`{name}`, 0)") for name in measures})


def exclude_values(
    df: DataFrame, column: str, values: Sequence, keep_null: bool = True
) -> DataFrame:
    """Drop rows where ``column`` is in ``values``. Nulls are also dropped unless ``keep_null`` is set."""
    return df.where(
        ~is_one_of(col(column), values) if keep_null else ~col(column).isin(*values)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_combinations(df: DataFrame, often_null: Sequence[str] = ()) -> DataFrame:
    """Return the distinct rows of a DataFrame of numeric and boolean columns, each with its count ``n``.

    Spark's fast aggregation hash map only supports non-null keys, so each ``often_null`` column
    is grouped as a not-null flag and a zero-filled value.
    """
    column_types = dict(df.dtypes)
    flag_cols = {name: f"_has_{name}" for name in often_null}
    filled_df = df.withColumns(
        {name: coalesce(name, lit(0).cast(column_types[name])) for name in flag_cols}
        | {flag: col(name).isNotNull() for name, flag in flag_cols.items()}
    )
    counts_df = filled_df.groupBy(*filled_df.columns).agg(count("*").alias("n"))
    restored_cols = {
        name: when(col(flag), col(name)) for name, flag in flag_cols.items()
    }
    return counts_df.withColumns(restored_cols).drop(*flag_cols.values())
