"""Crash-safe merges into a Parquet table: a failure at any point neither loses nor duplicates rows."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyworks.functions.aggregates import sum_typed_columns
from tallyworks.operators.joins import join_null_safe
from tallyworks.runtime import materialize
from tallyworks.sources.files import Location, scratch_folder
from tallyworks.sources.tables import read_result, write_partitions, write_table

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by(*keys: str) -> MergeFunction:
    """Return a merge function that upserts changes on ``keys``, using null-safe equality."""
    return lambda target, changes: join_null_safe(
        target, changes.select(*keys), keys, "anti"
    ).unionByName(changes)


def accumulate_by(*keys: str) -> MergeFunction:
    """Return a merge function that adds changes to the existing totals for each key."""

    def accumulate(target: DataFrame, changes: DataFrame) -> DataFrame:
        measures = {
            name: data_type for name, data_type in target.dtypes if name not in keys
        }
        return (
            target.unionByName(changes).groupBy(*keys).agg(*sum_typed_columns(measures))
        )

    return accumulate


@dataclass(frozen=True)
class MergedTable:
    """A single-writer result table, updated by overwriting the affected partitions.

    Plain Parquet has no transactions, so merged rows are written to a staging directory and then
    copied into the table. If the copy is interrupted, the next merge retries it first. Until then,
    ``read`` serves those partitions from the staging directory.
    """

    spark: SparkSession
    output_dir: str
    name: str
    schema: StructType
    partition_by: str | None = None

    def read(self) -> DataFrame:
        """Read the table as of the last fully staged merge. The result is empty before the first merge."""
        df = self._stored()
        for staging_dir, _ in self._interrupted_merges():
            staged = self._rows_in(staging_dir)
            df = df.where(~self._is_touched_by(staged)).unionByName(staged)
        return df

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, batch_id: int | None = None
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(their existing rows, changes)``.

        Each ``batch_id`` is applied only once, so replaying a micro-batch is idempotent.
        """
        for interrupted in self._interrupted_merges():
            self._copy_in(*interrupted)
        merge_id = uuid.uuid4().hex if batch_id is None else f"batch-{batch_id}"
        if self._receipt(merge_id).exists():
            return
        target = self._stored()
        if self._location().exists():
            changes = materialize(changes)
            target = target.where(self._is_touched_by(changes))
        with scratch_folder(
            self._location(".pending"), prefix=f"{merge_id}."
        ) as staging_dir:
            merge_fn(target, changes).write.parquet(staging_dir.path)
            (staging_dir / "_READY").touch()
            self._copy_in(staging_dir, merge_id)

    def _stored(self) -> DataFrame:
        if self._location().exists():
            return read_result(self.spark, self.output_dir, self.name, self.schema)
        return self.spark.createDataFrame([], self.schema).where(lit(False))

    def _rows_in(self, staging_dir: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir.path)

    def _is_touched_by(self, changes: DataFrame) -> Column:
        """Build a predicate matching the partitions present in ``changes``, including the null partition."""
        if self.partition_by is None:
            return lit(True)
        # Safe to collect: one value per day, week or bucket, regardless of how many rows change.
        partition_col = col(self.partition_by)
        affected = {
            row[0] for row in changes.select(partition_col).distinct().collect()
        }
        return when(partition_col.isNull(), None in affected).otherwise(
            partition_col.isin(list(affected - {None}))
        )

    def _copy_in(self, staging_dir: Location, merge_id: str) -> None:
        staged = self._rows_in(staging_dir)
        if self.partition_by is None:
            write_table(staged, self.output_dir, self.name)
        else:
            write_partitions(staged, self.output_dir, self.name, [self.partition_by])
        self._receipt(merge_id).touch()

    def _interrupted_merges(self) -> list[tuple[Location, str]]:
        """Return the staging directory and ID of each merge that was fully staged but not committed."""
        staging_root = self._location(".pending")
        started = (
            (staging_root / name, name.partition(".")[0])
            for name in staging_root.names()
        )
        ready = (
            (staging_dir, merge_id)
            for staging_dir, merge_id in started
            if (staging_dir / "_READY").exists()
        )
        return [
            (staging_dir, merge_id)
            for staging_dir, merge_id in ready
            if not self._receipt(merge_id).exists()
        ]

    def _receipt(self, merge_id: str) -> Location:
        return self._location(".merged") / merge_id

    def _location(self, suffix: str = "") -> Location:
        return Location(self.spark, f"{self.output_dir}/{self.name}{suffix}")
