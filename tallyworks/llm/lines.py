"""Deduplicate lines shared by many documents, such as menus and footers, keeping them in only one document.

Duplicates are identified without shuffling any text. Line hashes are range-partitioned and sorted by hash,
document and position, so the document that keeps a line sorts first. Each task streams through its partition and
emits the later occurrences, which are aggregated into a compressed bitmap per document (see ``bitmaps``).

To avoid skew, the partition key includes the document and position, so a line found in a third of the corpus is
spread over as many tasks as it needs. A task cannot resolve the first few documents of the two lines
at its partition boundaries; only those rows are shuffled again to be ranked.
"""

import string
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    length,
    lit,
    posexplode,
    sha2,
    size,
    split,
    substring,
    translate,
    unhex,
    when,
)

from tallyworks.llm.bitmaps import from_bitmap, to_bitmap
from tallyworks.llm.corpus import (
    select_texts_with_id,
    row_key,
    staged,
    task_count,
    select_texts,
)

MIN_CHARS = 40
MIN_DOCUMENTS = 5
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# With SHA-256 truncated to this many bytes, the collision probability among 1e12 distinct lines is 1e-15.
HASH_BYTES = 16
LINES_PER_TASK = 2_000_000


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep_newest: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, the ``keep`` bitmap and the deduplicated ``text`` per row.

    ``build_keep_bitmaps`` selects the lines to drop, and ``apply_bitmaps`` removes them.
    """
    return apply_bitmaps(
        documents,
        staged(build_keep_bitmaps(documents, min_chars, min_documents, keep_newest)),
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep_newest: bool = True,
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_dropped`` and the ``keep`` bitmap for each text with lines to drop.

    Lines are split on line feeds and compared ignoring ASCII case and leading or trailing whitespace.
    A line of at least ``min_chars`` characters found in ``min_documents`` or more documents is kept only in the
    document with the largest id (the smallest if ``keep_newest`` is false), including any repeats within it.

    Texts are never truncated, and a null or empty text counts as one empty line. Rows with the same id count as
    one document and get one bitmap per distinct text. Rows with a null id are neither counted nor
    deduplicated. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    precedence = desc("doc_id") if keep_newest else asc("doc_id")
    sort_keys = [asc("hash"), precedence, asc("position")]
    # Materialize, because range partitioning makes an extra pass over these rows to sample its boundaries.
    occurrences = staged(_hash_lines(documents, min_chars))
    num_partitions = max(
        task_count(documents.sparkSession), occurrences.count() // lines_per_task
    )
    sorted_rows = occurrences.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = f"{occurrences.schema.toDDL()}, settled boolean"
    candidates = staged(
        sorted_rows.mapInArrow(
            lambda batches: _find_duplicate_occurrences(batches, min_documents), schema
        )
    )

    line_window = Window.partitionBy("hash")
    boundary_duplicates = (
        candidates.where(~col("settled"))
        .withColumn("holder", dense_rank().over(line_window.orderBy(precedence)))
        .withColumn("holders", F.max("holder").over(line_window))
        .where((col("holder") > 1) & (col("holders") >= min_documents))
    )
    dropped = candidates.where("settled").unionByName(
        boundary_duplicates.select(candidates.columns)
    )
    per_text = dropped.groupBy("doc_id", "row_key").agg(
        collect_set("position").alias("positions")
    )
    keep_bitmap = arrow_udf(_encode_bitmaps, "binary")("positions").alias("keep")
    return per_text.select(
        "doc_id",
        "row_key",
        size("positions").cast("long").alias("n_dropped"),
        keep_bitmap,
    )


def apply_bitmaps(documents: DataFrame, keep: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``keep`` and the retained lines as ``text`` for each row.

    A text is left unchanged if it has no bitmap or was modified after its bitmap was built. A null
    text becomes empty. The bitmaps grow with the corpus, so they are never broadcast: the texts are shuffled once.
    """
    joined = (
        select_texts(documents)
        .select("*", row_key("text"))
        .join(keep.hint("merge"), ["doc_id", "row_key"], "left")
    )
    filtered_text = arrow_udf(_filter_lines, "string")(
        when(col("keep").isNotNull(), col("text")), "keep"
    )
    return joined.select(
        "doc_id",
        size(_split_lines()).cast("long").alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        "keep",
        coalesce(filtered_text, "text").alias("text"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    # Fingerprint first: in the same select as posexplode, it would be recomputed for every line.
    texts = select_texts_with_id(documents).select("*", row_key("text"))
    lines = texts.select(
        "doc_id", "row_key", posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = btrim("line", lit(ASCII_WHITESPACE))
    digest = unhex(
        sha2(translate(trimmed, string.ascii_uppercase, string.ascii_lowercase), 256)
    )
    eligible_lines = lines.where(length(trimmed) >= min_chars)
    return eligible_lines.select(
        substring(digest, 1, HASH_BYTES).alias("hash"), "doc_id", "row_key", "position"
    )


def _find_duplicate_occurrences(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's confirmed duplicates (``settled``) and rows that depend on adjacent partitions.

    Only rows from the first ``min_documents`` documents containing the current line are buffered between batches.
    """
    pending, in_first_line = [], True
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        is_new_line = _differs_from_previous(rows["hash"])
        line_ids = is_new_line.cumsum() - 1
        line_starts = np.flatnonzero(is_new_line)
        doc_rank = (is_new_line | _differs_from_previous(rows["doc_id"])).cumsum()
        doc_rank -= doc_rank[line_starts][line_ids] - 1
        is_common = (
            np.maximum.reduceat(doc_rank, line_starts)[line_ids] >= min_documents
        )

        at_batch_end = (doc_rank <= min_documents) & (line_ids == line_ids[-1])
        at_partition_start = (
            (doc_rank <= min_documents)
            & (line_ids == 0)
            & in_first_line
            & ~at_batch_end
        )
        yield _with_settled_flag(
            rows.filter(
                is_common & (doc_rank > 1) & ~at_batch_end & ~at_partition_start
            ),
            settled=True,
        )
        yield _with_settled_flag(rows.filter(at_partition_start), settled=False)
        pending, in_first_line = [rows.filter(at_batch_end)], in_first_line and len(
            line_starts
        ) == 1
    yield from (_with_settled_flag(rows, settled=False) for rows in pending)


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _with_settled_flag(rows: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return rows.append_column("settled", pa.repeat(settled, len(rows)))


def _encode_bitmaps(positions: pa.Array) -> pa.Array:
    return pa.array(
        [to_bitmap(dropped.values.to_numpy()) for dropped in positions], pa.binary()
    )


def _filter_lines(texts: pa.Array, keep: pa.Array) -> pa.Array:
    def filter_text(text: bytes, bitmap: bytes) -> bytes:
        lines = text.split(b"\n")
        return b"\n".join(compress(lines, from_bitmap(bitmap, len(lines)).tolist()))

    rows = zip(texts.cast(pa.large_binary()), keep.to_pylist())
    return pa.array(
        [bitmap and filter_text(text.as_py(), bitmap) for text, bitmap in rows],
        pa.binary(),
    ).view(pa.string())
