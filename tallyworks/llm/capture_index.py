"""Build a global index over all archives, sorted by URL key and time, using an external k-way merge.

Tasks sort their captures into runs of bounded size, which are staged. Keys sampled from the runs range-partition
the key space, and for each partition a loser tree (Knuth, volume 3, 5.4.1) merges the runs' slices.
The partition boundaries include time and id, so one URL's captures can span any number of partitions.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tallyworks.llm.corpus import staged
from tallyworks.llm.tasks import run_starts

KEY = ["url_key", "captured_at", "page_id", "file", "offset"]
# Sentinel that makes null page ids sort last.
NULL_PAGE_ID = 2**63 - 1
CAPTURES_PER_PARTITION = 200_000
SAMPLES_PER_PARTITION = 32
CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id long, file string, offset long, length long, url string,"
    " record_type string, refers_to long, payload_bytes long, payload_digest string"
)
INDEX_SCHEMA = (
    f"{CAPTURE_SCHEMA}, part long, line long, capture_no long, at_edge boolean"
)

_URL_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>\[[^]]*\]|[^/?#:]*)(?P<port>:\d+)?"
    r"(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)


def write_capture_index(
    records: DataFrame,
    output_dir: str,
    captures_per_partition: int = CAPTURES_PER_PARTITION,
) -> DataFrame:
    """Merge rows from ``warc.read_archives`` or ``warc.read_crawl`` into a new ``index`` table and read it back.

    Ties on URL key and time are broken by page id, nulls last, and then by file and offset, so
    duplicate records are all retained. Empty input produces an empty index.
    """
    spark = records.sparkSession
    captures = records.select(
        [field.split()[0] for field in CAPTURE_SCHEMA.split(",")[1:]]
    )
    runs = staged(
        captures.mapInArrow(
            lambda batches: map(_build_sorted_run, batches), CAPTURE_SCHEMA
        )
    )
    num_captures = runs.count()
    num_partitions = max(
        math.ceil(num_captures / captures_per_partition),
        spark.sparkContext.defaultParallelism,
    )
    keys = runs.select(KEY).withColumn(
        "page_id", coalesce("page_id", lit(NULL_PAGE_ID))
    )
    # Collect only a fixed-size sample of keys per partition, as Spark's own sort does.
    sample = sorted(
        map(
            tuple,
            keys.sample(
                min(SAMPLES_PER_PARTITION * num_partitions / (num_captures + 1), 1.0), 0
            ).collect(),
        )
    )
    boundaries = spark.sparkContext.broadcast(
        sample[SAMPLES_PER_PARTITION::SAMPLES_PER_PARTITION]
    )

    slices = runs.mapInArrow(
        lambda batches: (_split_runs(batch, boundaries.value) for batch in batches),
        f"part long, captures array<{runs.schema.simpleString()}>",
    )
    merged = (
        slices.repartition(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(lambda rows: _merge_runs(rows), INDEX_SCHEMA)
    )
    merged.write.parquet(f"{output_dir}/index")
    return read_capture_index(spark, output_dir)


def read_capture_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all captures, with their zero-based global ``position`` and their ``capture_no`` within the URL key."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{base_dir}/index")
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # These tables are small: one row per partition, and one per key at either edge of a partition.
    partition_offsets = (
        index.groupBy("part")
        .count()
        .select("part", F.sum("count").over(preceding).alias("lines_before"))
    )
    edge_counts = index.where("at_edge").groupBy("part", "url_key").count()
    key_offsets = edge_counts.select(
        "part",
        "url_key",
        F.sum("count").over(preceding.partitionBy("url_key")).alias("carried"),
    )
    joined = index.join(broadcast(partition_offsets), "part").join(
        broadcast(key_offsets), ["part", "url_key"], "left"
    )
    return joined.fillna(0, ["lines_before", "carried"]).select(
        (col("lines_before") + col("line")).alias("position"),
        (col("carried") + col("capture_no")).alias("capture_no"),
        *index.columns[:-4],
    )


def url_key(url: str) -> str:
    """The sort-friendly form of a URL, in which a site's pages stand together: ``org,example)/a?x=1&y=2``.

    Case, scheme, credentials, ``www``, a default port, the fragment and the order of arguments are ignored.
    Anything without a host is its own key.
    """
    if not (parts := _URL_PATTERN.match(url.lower())):
        return url.lower()
    port = (
        ""
        if (parts["scheme"], parts["port"]) in (("http", ":80"), ("https", ":443"))
        else parts["port"] or ""
    )
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{','.join(reversed(parts['host'].strip('.').split('.')))}{port}){parts['path'] or '/'}{query}"


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each value."""
    if not runs:
        return
    iterators = list(map(iter, runs))
    num_runs = len(runs)

    def next_entry(run: int) -> tuple:
        """Return the run's next entry, which sorts by value and then by run; an exhausted run sorts last."""
        for value in iterators[run]:
            return False, value, run
        return True, run, run

    losers = [None] * num_runs
    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while not winner[0]:
        _, value, run = winner
        yield value
        winner = next_entry(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2


def _build_sorted_run(captures: pa.RecordBatch) -> pa.RecordBatch:
    keyed = captures.add_column(
        0, "url_key", pa.array(map(url_key, captures["url"].to_pylist()), pa.string())
    )
    return keyed.take(
        pc.sort_indices(_key_columns(keyed), [(name, "ascending") for name in KEY])
    )


def _key_columns(captures: pa.RecordBatch) -> pa.RecordBatch:
    return captures.select(KEY).set_column(
        KEY.index("page_id"), "page_id", captures["page_id"].fill_null(NULL_PAGE_ID)
    )


def _key_tuples(captures: pa.RecordBatch) -> list[tuple]:
    return list(
        zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in _key_columns(captures).columns
            )
        )
    )


def _split_runs(captures: pa.RecordBatch, boundaries: list[tuple]) -> pa.RecordBatch:
    """Split staged rows at partition boundaries, and wherever a smaller key marks the start of a new run."""
    keys = _key_tuples(captures)
    partition_ids = [bisect_right(boundaries, key) for key in keys]
    starts = [
        i
        for i in range(len(keys))
        if not i or partition_ids[i] != partition_ids[i - 1] or keys[i] < keys[i - 1]
    ]
    slices = pa.ListArray.from_arrays([*starts, len(keys)], captures.to_struct_array())
    return pa.record_batch(
        {
            "part": pa.array([partition_ids[i] for i in starts], pa.int64()),
            "captures": slices,
        }
    )


def _merge_runs(slices: pa.Table) -> pa.Table:
    runs = slices["captures"].combine_chunks()
    captures = pa.RecordBatch.from_struct_array(runs.flatten())
    keys = _key_tuples(captures)
    offsets = (runs.offsets.to_numpy() - runs.offsets[0].as_py()).tolist()
    indexed_runs = [
        zip(keys[start:stop], range(start, stop))
        for start, stop in zip(offsets, offsets[1:])
    ]
    merged = captures.take([i for _, i in loser_tree_merge(indexed_runs)])

    row_indices = np.arange(len(merged))
    key_starts = run_starts(merged["url_key"].to_numpy(zero_copy_only=False))
    key_start_by_row = key_starts.repeat(np.diff(key_starts, append=len(merged)))
    position_columns = {
        "part": np.full(len(merged), slices["part"][0].as_py()),
        "line": row_indices,
        "capture_no": row_indices - key_start_by_row + 1,
        "at_edge": (key_start_by_row == 0) | (key_start_by_row == key_starts[-1]),
    }
    return pa.table(dict(zip(merged.column_names, merged.columns)) | position_columns)
