"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources import changelog, merging
from tallyworks.sources.schemas import SCHEMAS


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_while_copying(table: str) -> Iterator[None]:
    """Interrupt writes to ``table`` in the worst-case state: replaced rows deleted and only one new row written."""

    def inject_write_failure(write: Callable) -> Callable:
        def write_partially(rows: DataFrame, output_dir: str, name: str, *partitioning):
            if table not in (name, Path(output_dir).name):
                return write(rows, output_dir, name, *partitioning)
            write(rows.limit(1), output_dir, name, *partitioning)
            raise Stopped

        return write_partially

    mock_write_table = inject_write_failure(merging.write_table)
    mock_write_partitions = inject_write_failure(merging.write_partitions)
    with (
        mock.patch.multiple(
            merging,
            write_table=mock_write_table,
            write_partitions=mock_write_partitions,
        ),
        mock.patch.object(changelog, "write_table", mock_write_table),
    ):
        yield


def inject_task_failures(rows: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted all of its batches."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return rows.repartition(3).mapInArrow(fail_first_attempt, rows.schema)


def get_executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def list_data_files(data_dir: Path) -> set[Path]:
    """List Parquet files recursively. Each write uses new file names, so equal sets mean nothing was rewritten."""
    return set(data_dir.rglob("*.parquet"))


def frame(spark: SparkSession, columns: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table with its declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, with a view for every table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    actual, expected = actual.flatten(), expected.flatten()
    assert actual.column_names == expected.column_names
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name
        for field in actual.schema
        if _field_signature(field)[1] not in ("double", "list")
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual_rows, expected_rows = (
        (side.sort_by(sort_keys) if sort_keys else side).to_pylist()
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            mismatches = {
                name: (value, expected_row[name])
                for name, value in actual_row.items()
                if not _is_close(value, expected_row[name])
            }
            assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def _field_signature(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_decimal(field.type):
        return field.name, "decimal"
    return field.name, "list" if pa.types.is_list(field.type) else str(field.type)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
