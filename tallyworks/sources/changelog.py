"""An append-only, merge-on-read table for small batches of upserts whose keys are scattered across the table."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructType

from tallyworks.sources.files import Location
from tallyworks.sources.tables import write_table

SEGMENTS_PER_COMPACTION = 8
# Maximum number of lookup keys to broadcast; larger lookups use a shuffle join.
MAX_BROADCAST_KEYS = 1_000_000
# Maximum number of lookup keys for predicate pushdown, which reads one page per key from a sorted segment.
PUSHED_KEYS = 500
ROWS_PER_PAGE = 1000


class Segment(NamedTuple):
    """A directory containing the rows of batches ``first`` to ``last``, inclusive."""

    first: int
    last: int
    folder: Location


@dataclass(frozen=True)
class ChangeLog:
    """A single-writer result table, stored as one directory of changed rows per batch.

    ``resolve`` reduces any range of batches to its current rows, such as the latest record per key.
    It is applied on read and during compaction, which merges recent segments once their combined size is close
    to that of the preceding segment, so each row is rewritten O(log n) times. Segments are immutable and visible
    only once committed, so readers see whole batches and an interruption loses no data. For point lookups,
    set ``sorted_by`` to the key so that the Parquet page index can skip unrelated pages.
    """

    spark: SparkSession
    output_dir: str
    name: str
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]
    sorted_by: str | None = None

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty until the first batch is committed."""
        return self.resolve(self._rows(self._segments()))

    def look_up(self, changes: DataFrame, key: str) -> DataFrame:
        """Read only the keys in ``changes``, filtering before ``resolve``. Evaluates ``changes`` repeatedly."""
        keys = changes.select(key).dropna()
        if len(key_rows := keys.take(PUSHED_KEYS + 1)) <= PUSHED_KEYS:
            return self.resolve(
                self._rows(self._segments()).where(
                    _equals_any(key, sorted({row[0] for row in key_rows}))
                )
            )
        key_count, min_key, max_key = keys.agg(
            count(key), F.min(key), F.max(key)
        ).first()
        candidates = self._rows(self._segments()).where(
            col(key).between(min_key, max_key)
        )
        return self.resolve(
            candidates.join(
                broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys,
                key,
                "semi",
            )
        )

    def append(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append the next batch. Passing a ``batch_id`` makes the write idempotent: replayed batches are skipped."""
        next_batch_id = max(
            (segment.last + 1 for segment in self._segments()), default=0
        )
        current_batch_id = next_batch_id if batch_id is None else batch_id
        if current_batch_id >= next_batch_id:
            self._write(changes, current_batch_id, current_batch_id)
        self._compact()

    def superseded(self) -> list[str]:
        """Return obsolete segment paths. They are retained for in-flight readers and can be deleted afterwards."""
        active_paths = {segment.folder.path for segment in self._segments()}
        return sorted(
            {segment.folder.path for segment in self._listed()} - active_paths
        )

    def _compact(self) -> None:
        to_merge, total_bytes = [], 0
        for segment in self._segments():
            if to_merge and segment.folder.size() > 2 * total_bytes:
                break
            to_merge.append(segment)
            total_bytes += segment.folder.size()
        if len(to_merge) >= SEGMENTS_PER_COMPACTION:
            self._write(
                self.resolve(self._rows(to_merge)), to_merge[-1].first, to_merge[0].last
            )

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        segment_name = f"batches-{first}-{last}-{uuid.uuid4().hex}"
        rows, options = rows.select(self.schema.names), {}
        if self.sorted_by:
            rows = rows.orderBy(self.sorted_by)
            options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        write_table(rows, self._location().path, segment_name, (), options)
        (self._location() / segment_name / "_READY").touch()

    def _rows(self, segments: list[Segment]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema).where(lit(False))
        return self.spark.read.schema(self.schema).parquet(
            *(segment.folder.path for segment in segments)
        )

    def _segments(self) -> list[Segment]:
        """Return the minimal set of committed segments that covers each batch exactly once, newest first."""
        active: list[Segment] = []
        for segment in sorted(
            self._listed(), key=lambda segment: (-segment.last, segment.first)
        ):
            if (not active or segment.last < active[-1].first) and (
                segment.folder / "_READY"
            ).exists():
                active.append(segment)
        return active

    def _listed(self) -> list[Segment]:
        table_dir = self._location()
        segment_names = (
            name for name in table_dir.names() if name.startswith("batches-")
        )
        return [
            Segment(*map(int, name.split("-")[1:3]), table_dir / name)
            for name in segment_names
        ]

    def _location(self) -> Location:
        return Location(self.spark, f"{self.output_dir}/{self.name}")


def _equals_any(column: str, values: list) -> Column:
    """Build a balanced OR tree of equalities. With ``IN``, page pruning would use only the list's min and max."""
    if len(values) > 1:
        return _equals_any(column, values[::2]) | _equals_any(column, values[1::2])
    return col(column) == lit(values[0]) if values else lit(False)
