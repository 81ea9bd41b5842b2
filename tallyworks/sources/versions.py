"""Versioned result tables with atomic commits and time travel.

Data is first written to new directories under ``_parts``, invisible to readers. A small commit file listing
every directory in the version is then added to ``_commits`` under the next version number. Readers start from
a commit, so they never see a partial version, and a failed write leaves the previous version current.
Files are never modified or deleted, and versions share the directories of unchanged partitions.
A job that writes many partitions at once puts them all in a single directory under ``_batches``.
"""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyworks.runtime import run_concurrently
from tallyworks.sources.files import Location

# One value for each of a table's partition columns.
Partition = tuple[str | int | date, ...]
UNPARTITIONED: Partition = ()
# Spark's directory name for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """Commit metadata. ``parts`` maps each partition directory to its write ID or its path under ``_batches``."""

    number: int
    committed_at: str
    label: str | None
    columns: str
    parts: Mapping[str, str]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``<output_dir>/<name>``. Partition columns are stored in the data files."""

    spark: SparkSession
    output_dir: str
    name: str
    partition_by: Sequence[str] = ()

    def publish(
        self, data: DataFrame | Mapping[Partition, DataFrame], label: str | None = None
    ) -> Version:
        """Atomically overwrite the whole table or the given partitions, even with empty data.

        ``label`` is an idempotency key: it is committed only once, so a run that labels its versions is safe to retry.
        """
        if existing := self.labelled(label):
            return existing
        partitions = {UNPARTITIONED: data} if isinstance(data, DataFrame) else data
        if not partitions or any(
            len(partition) != len(self.partition_by) for partition in partitions
        ):
            raise ValueError(
                f"{self.name} is published by partitions of {tuple(self.partition_by)}"
            )
        schema_ddl, *other_schemas = {
            df.schema.toNullable().toDDL() for df in partitions.values()
        }
        if other_schemas:
            raise ValueError(f"The partitions of {self.name} differ in their columns")

        write_id = uuid.uuid4().hex
        df_by_folder = {
            self._folder(partition): df for partition, df in partitions.items()
        }
        writes = (
            partial(df.write.parquet, self._path(folder, write_id))
            for folder, df in df_by_folder.items()
        )
        run_concurrently(self.spark, *writes)
        return self._commit(schema_ddl, dict.fromkeys(df_by_folder, write_id), label)

    def publish_occurring(self, df: DataFrame, label: str | None = None) -> Version:
        """Atomically overwrite the partitions present in ``df`` in a single job (dynamic partition overwrite).

        Small partitions get one file; large ones are split across tasks. Raises on a null or empty partition value.
        """
        if not self.partition_by:
            return self.publish(df, label)
        if existing := self.labelled(label):
            return existing
        # Spark omits partition columns from the data files, so partition by copies of them.
        partition_cols = {f"by_{name}": col(name) for name in self.partition_by}
        if collisions := partition_cols.keys() & set(df.columns):
            raise ValueError(
                f"{self.name} needs the names {sorted(collisions)} for its folders"
            )
        batches_dir = self._location() / "_batches"
        write_id = uuid.uuid4().hex
        writer = df.withColumns(partition_cols).hint("rebalance", *partition_cols).write
        writer.partitionBy(*partition_cols).parquet((batches_dir / write_id).path)

        partition_paths = {UNPARTITIONED: write_id}
        for column in partition_cols:
            partition_paths = {
                (*values, unquote(name.removeprefix(f"{column}="))): f"{path}/{name}"
                for values, path in partition_paths.items()
                for name in (batches_dir / path).names()
                if name.startswith(f"{column}=")
            }
        if any(HIVE_DEFAULT_PARTITION in values for values in partition_paths):
            raise ValueError(
                f"Some rows of {self.name} lack a value for {tuple(self.partition_by)}"
            )
        parts = {self._folder(values): path for values, path in partition_paths.items()}
        return self._commit(df.schema.toNullable().toDDL(), parts, label)

    def restore(self, number: int, within: Partition = UNPARTITIONED) -> Version:
        """Restore an earlier version, or only its partitions with the prefix ``within``. No data is copied."""
        target = self.version(number)
        return self._commit(
            target.columns, self._parts(target, within), None, cleared=within
        )

    def read(
        self, version: Version | None = None, within: Partition = UNPARTITIONED
    ) -> DataFrame:
        """Read the partitions with the prefix ``within`` from a version (the current one by default).

        The DataFrame is pinned to that version and is unaffected by later commits.
        """
        version = version or self.version()
        schema = StructType.fromDDL(version.columns)
        if paths := [
            self._path(*part) for part in self._parts(version, within).items()
        ]:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.createDataFrame([], schema).limit(0)

    def read_differing(
        self, old: Version, new: Version, within: Partition = UNPARTITIONED
    ) -> list[DataFrame]:
        """Read both versions, skipping the partitions they share."""
        shared = old.parts.items() & new.parts.items()
        return [
            self.read(
                replace(version, parts=dict(version.parts.items() - shared)), within
            )
            for version in (old, new)
        ]

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given 1-based number, or the current version by default."""
        numbers = self.numbers()
        number = max(numbers, default=1) if number is None else number
        if number not in numbers:
            raise LookupError(f"{self.output_dir}/{self.name} has no version {number}")
        return self._load(number)

    def numbers(self) -> list[int]:
        """Return all version numbers in ascending order."""
        names = (self._location() / "_commits").names()
        return sorted(
            int(name.removesuffix(".json"))
            for name in names
            if re.fullmatch(r"\d+\.json", name)
        )

    def labelled(self, label: str | None) -> Version | None:
        """Return the version published with this label, if any."""
        newest_first = map(self._load, reversed(self.numbers())) if label else ()
        return next(
            (version for version in newest_first if version.label == label), None
        )

    def abandoned(self) -> list[str]:
        """List orphaned directories that no version references. They are safe to delete once no writer is running."""
        parts = {
            part
            for number in self.numbers()
            for part in self._load(number).parts.items()
        }
        folders, batches_dir = [
            self._location() / "_parts"
        ], self._location() / "_batches"
        for _ in range(len(self.partition_by) + 1):
            folders = [folder / name for folder in folders for name in folder.names()]
        folders += [
            batches_dir / name
            for name in set(batches_dir.names())
            - {write_ref.split("/")[0] for _, write_ref in parts}
        ]
        return sorted(
            {folder.path for folder in folders} - {self._path(*part) for part in parts}
        )

    def _commit(
        self,
        schema_ddl: str,
        parts: Mapping[str, str],
        label: str | None,
        cleared: Partition | None = None,
    ) -> Version:
        """Commit with optimistic concurrency: on a version conflict, retry on top of the other writer's commit."""
        while True:
            number = max(self.numbers(), default=0)
            retained = {}
            if number:
                current = self._load(number)
                replaced = parts.keys() | (
                    self._parts(current, cleared) if cleared is not None else ()
                )
                retained = {
                    folder: write_ref
                    for folder, write_ref in current.parts.items()
                    if folder not in replaced
                }
                if retained and current.columns != schema_ddl:
                    raise ValueError(
                        f"The other partitions of {self.name} have the columns {current.columns}"
                    )
            version = Version(
                number + 1,
                datetime.now(UTC).isoformat(),
                label,
                schema_ddl,
                {**retained, **parts},
            )
            if self._commit_file(version.number).create(
                json.dumps(asdict(version), indent=1)
            ):
                return version

    def _load(self, number: int) -> Version:
        return Version(**json.loads(self._commit_file(number).text()))

    def _parts(self, version: Version, within: Partition) -> dict[str, str]:
        prefix = self._folder(within)
        return {
            folder: write_ref
            for folder, write_ref in version.parts.items()
            if folder.startswith(prefix)
        }

    def _folder(self, partition: Partition) -> str:
        return "".join(
            f"{name}={quote(str(value), safe='')}/"
            for name, value in zip(self.partition_by, partition)
        )

    def _path(self, folder: str, write_ref: str) -> str:
        relative_path = (
            f"_batches/{write_ref}"
            if "/" in write_ref
            else f"_parts/{folder}{write_ref}"
        )
        return f"{self.output_dir}/{self.name}/{relative_path}"

    def _commit_file(self, number: int) -> Location:
        return self._location() / "_commits" / f"{number:08}.json"

    def _location(self) -> Location:
        return Location(self.spark, f"{self.output_dir}/{self.name}")


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish ``df`` as the next version of an unpartitioned table and read it back."""
    table = VersionedTable(df.sparkSession, output_dir, name)
    return table.read(table.publish(df))


def read_published(
    spark: SparkSession, output_dir: str, name: str, version: int | None = None
) -> DataFrame:
    """Read a published table at the given version (the current one by default)."""
    table = VersionedTable(spark, output_dir, name)
    return table.read(table.version(version))
