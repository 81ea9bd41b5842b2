"""Parquet I/O for input tables with declared schemas and intermediate results that are overwritten on rerun.

Inputs are files or directories at ``<data_dir>/<name>.parquet``. Results are written to ``<output_dir>/<name>``;
the rest of the output directory is untouched. Reports for downstream consumers are published instead (see ``versions``).
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from tallyworks.operators.prepare import quote_identifiers
from tallyworks.period import Period
from tallyworks.sources.footers import find_missing_columns
from tallyworks.sources.schemas import DATE_COLUMN_BY_TABLE, SCHEMAS


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, period: Period | None = None
) -> DataFrame:
    """Read an input table, raising if any file lacks a declared column (Spark would silently read nulls).

    Tables in ``DATE_COLUMN_BY_TABLE`` are filtered to ``period``, and partitions outside it are pruned.
    Other tables are read in full.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))
    files = df.inputFiles()
    if period and (date_column := DATE_COLUMN_BY_TABLE.get(name)):
        is_date_type = SCHEMAS[name][date_column].dataType == DateType()
        df = df.where(
            period.has_day(date_column)
            if is_date_type
            else period.has_moment(date_column)
        )
        files = [
            file
            for file in files
            if _may_overlap_period(
                file.rpartition(f"/{name}.parquet")[2], date_column, period
            )
        ]
    if missing := find_missing_columns(spark, files, df.columns):
        raise ValueError(f"Table {name} lacks the columns {', '.join(missing)}")
    return df


def _may_overlap_period(relative_path: str, date_column: str, period: Period) -> bool:
    date_match = re.search(rf"/{date_column}=(\d{{4}}-\d\d-\d\d)[^/]*/", relative_path)
    return (
        not date_match
        or period.start.isoformat() <= date_match[1] <= period.end.isoformat()
    )


def fingerprint_inputs(spark: SparkSession, data_dir: str, names: Iterable[str]) -> str:
    """Hash the tables' file metadata to detect added, removed or rewritten files without opening them."""
    paths = [input_path(data_dir, name) for name in names]
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def read_result(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a result table with all columns, including partition columns, in ``schema`` order."""
    return (
        spark.read.schema(schema)
        .parquet(f"{output_dir}/{name}")
        .selectExpr(*quote_identifiers(schema.names))
    )


def write_table(
    rows: DataFrame,
    output_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Overwrite an entire result table and read it back."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **(options or {})
    )
    writer.parquet(f"{output_dir}/{name}", partitionBy=list(partition_by) or None)
    return read_result(rows.sparkSession, output_dir, name, rows.schema)


def write_partitions(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    The rebalance hint produces one file per small partition and splits large partitions across tasks.
    """
    writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        f"{output_dir}/{name}"
    )


def write_partition(
    rows: DataFrame,
    output_dir: str,
    name: str,
    partition_spec: Mapping[str, str | date],
) -> DataFrame:
    """Overwrite a single partition, even if ``rows`` is empty, and read it back.

    ``rows`` must include the partition columns, with values matching ``partition_spec``.
    """
    table_path = f"{output_dir}/{name}"
    path = "/".join(
        [table_path, *(f"{column}={value}" for column, value in partition_spec.items())]
    )
    rows.drop(*partition_spec).write.mode("overwrite").parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .option("basePath", table_path)
        .parquet(path)
        .select(*rows.columns)
    )
