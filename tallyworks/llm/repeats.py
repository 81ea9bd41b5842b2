"""Exact substring deduplication against earlier documents, using merged Burrows-Wheeler transforms (BWT).

There is no global index. Byte windows are routed by their anchors (see ``fragments``), so all copies of a
window land in the same bucket, and each bucket is indexed by one task:

1. The texts are shuffled once into partitions of a few megabytes (``shelf`` in records and parameters).
2. Only anchors are sent to the buckets, which request those that occur in more than one document.
3. The partitions send the requested fragments. Each bucket builds a BWT per shard of distinct fragments and
   merges them (see ``bwt``). Each repeated interval identifies the first document containing a window.
4. The locations of windows in later documents are sent back to their partitions, where they are removed.

A hot anchor has too many fragments for one bucket. To handle this skew, each partition deduplicates the fragments
of hot anchors locally, and the duplicates reuse the canonical fragment's result. The distinct fragments are salted
across buckets according to their count. The first occurrences within each salt are then shuffled again by window
hash. Hashing and sampling only affect routing; matches are always determined by comparing bytes.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tallyworks.llm.bwt import SHARD_SYMBOLS, find_repeated_intervals
from tallyworks.llm.corpus import select_texts_with_id, total_bytes
from tallyworks.llm.fragments import (
    Fragments,
    split_into_fragments,
    fragment_bytes,
    substring_hashes,
    max_fragment_bytes,
)
from tallyworks.llm.packets import (
    PACKET_SCHEMA,
    Fields,
    PacketExchange,
    get_partition_id,
    cast_records,
)
from tallyworks.llm.tasks import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    splitmix64,
    slices_by_size,
    text_bytes,
)

MATCH_BYTES = 50
PARTITION_BYTES = 6 << 20
SHARDS_PER_MERGE = 4
# An anchor is hot from about this many fragments, and is detected when it appears 25 times in the sample.
HOT_ANCHOR_FRAGMENTS = 20_000
HOT_ANCHOR_SAMPLE_HITS = 25
SAMPLE_CHUNK_BYTES = 512
# Hot anchors are stored in a bitmap indexed by a subset of their bits, bounded at 2^20 64-bit words.
# False positives are salted too.
BITMAP_INDEX_BITS = 20
PARTITIONS_PER_SALT = 8
FRAGMENTS_PER_BATCH = 1 << 15

# A run of consecutive windows, located by its starting byte offset within its partition.
LOCATION_FIELDS = [("shelf", "<i4"), ("start", "<u4"), ("windows", "<i4")]
OCCURRENCE_FIELDS = [
    ("anchor", "<u4"),
    ("salted", "?"),
    ("doc_id", "<i8"),
    *LOCATION_FIELDS,
]
# A duplicate of the fragment at offset ``original`` in the same partition, which may be in an earlier document.
LOCAL_DUPLICATE_FIELDS = [*LOCATION_FIELDS, ("original", "<u4"), ("is_later", "?")]
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    length: int = MATCH_BYTES,
    partition_bytes: int = PARTITION_BYTES,
    crowded_fragments: int = HOT_ANCHOR_FRAGMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of its UTF-8 text.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs in a document with a smaller id.
    Matches are computed on the original input and never cross document boundaries. Spans are maximal and ``end``
    is exclusive; they may split a character, so ``kept`` is binary. Nothing is removed from null or empty texts
    or those shorter than ``length``, and repetition within a text is ignored. Rows sharing an id are all returned
    and are not deduplicated against each other. Rows with a null id cannot be ordered and are dropped. A text is
    never split across partitions, and long or repetitive texts do not skew the buckets. Other columns are ignored
    regardless of name. Empty input returns no rows.
    """
    if not 2 <= length <= 1000:
        raise ValueError("length must be between 2 and 1000")
    spark = documents.sparkSession
    texts = select_texts_with_id(documents)
    corpus_bytes = total_bytes(texts)
    # Use a prime partition count so that regularly spaced ids are distributed evenly.
    exchange = PacketExchange(
        _next_prime(
            max(corpus_bytes // partition_bytes, spark.sparkContext.defaultParallelism)
        ),
        _record_layouts(length),
    )
    hot_bitmap = _find_hot_anchors(texts, length, crowded_fragments)

    def partition_texts() -> GroupedData:
        return exchange.by_box(
            texts.withColumn("box", pmod("doc_id", lit(exchange.boxes)).cast("int"))
        )

    def apply_to_buckets(
        packets: DataFrame, func: Callable[..., pa.Table]
    ) -> DataFrame:
        return exchange.deliver(packets).applyInArrow(
            lambda inbox: func(inbox, exchange, length), PACKET_SCHEMA
        )

    def apply_to_partitions(
        packets: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = partition_texts().cogroup(exchange.deliver(packets))
        return cogrouped.applyInArrow(
            lambda rows, inbox: func(_TextPartition(rows), inbox, exchange, length),
            schema,
        )

    occurrences = partition_texts().applyInArrow(
        lambda rows: _emit_occurrences(
            _TextPartition(rows), hot_bitmap, exchange, length
        ),
        PACKET_SCHEMA,
    )
    requests = exchange.deliver(occurrences).applyInArrow(
        lambda inbox: _request_candidate_fragments(inbox, exchange), PACKET_SCHEMA
    )
    fragments = apply_to_partitions(requests, _fetch_fragments, PACKET_SCHEMA)
    repeats = apply_to_buckets(fragments, _find_repeats)
    return apply_to_partitions(
        (
            apply_to_buckets(repeats, _resolve_salted_repeats)
            if hot_bitmap.size
            else repeats
        ),
        _remove_spans,
        RESULT_SCHEMA,
    )


def _record_layouts(length: int) -> dict[str, Fields]:
    return {
        "sightings": OCCURRENCE_FIELDS,
        "requests": [*OCCURRENCE_FIELDS, ("bucket", "<i4")],
        "fragments": [
            *OCCURRENCE_FIELDS,
            ("content", "u1", (max_fragment_bytes(length),)),
        ],
        "repeats": LOCATION_FIELDS,
        "twins": LOCAL_DUPLICATE_FIELDS,
    }


class _TextPartition:
    """The texts of one partition, concatenated in a deterministic order regardless of input order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = get_partition_id(rows)
        self.doc_ids = rows["doc_id"].to_numpy()
        self.data, self.offsets = text_bytes(rows["text"])

    def rows_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, starts, side="right") - 1


def _emit_occurrences(
    shelf: _TextPartition, hot_bitmap: np.ndarray, post: PacketExchange, length: int
) -> pa.Table:
    fragments = split_into_fragments(shelf.data, shelf.offsets, length)
    salted = _is_hot_anchor(fragments.anchors, hot_bitmap)
    doc_ids = shelf.doc_ids[shelf.rows_at(fragments.starts)]
    canonical_indices = _find_canonical_fragments(
        shelf, fragments, np.flatnonzero(salted), length
    )
    is_duplicate = canonical_indices < np.arange(len(canonical_indices))
    locations = cast_records(
        canonical_indices,
        LOCATION_FIELDS,
        shelf=shelf.number,
        start=fragments.starts,
        windows=fragments.windows,
    )
    duplicate_fields = {
        "original": fragments.starts[canonical_indices],
        "is_later": doc_ids > doc_ids[canonical_indices],
    }
    duplicates = cast_records(
        locations[is_duplicate],
        LOCAL_DUPLICATE_FIELDS,
        **{name: values[is_duplicate] for name, values in duplicate_fields.items()},
    )

    anchors = fragments.anchors[~is_duplicate]
    salted = salted[~is_duplicate]
    anchors[salted] = _salt_anchors(anchors[salted], shelf.number)
    occurrence_fields = {
        "anchor": anchors,
        "salted": salted,
        "doc_id": doc_ids[~is_duplicate],
    }
    occurrences = post.send(
        "sightings",
        shelf.number,
        (anchors >> 32) % post.boxes,
        locations.compress(~is_duplicate),
        **occurrence_fields,
    )
    return pa.concat_tables(
        [occurrences, post.send("twins", shelf.number, duplicates["shelf"], duplicates)]
    )


def _find_canonical_fragments(
    shelf: _TextPartition, fragments: Fragments, candidates: np.ndarray, length: int
) -> np.ndarray:
    """Map each fragment to the index of an identical earlier fragment among ``candidates``, or else to its own index."""
    canonical_indices = np.arange(len(fragments.starts))
    for batch_start in range(0, len(candidates), FRAGMENTS_PER_BATCH):
        batch = candidates[batch_start : batch_start + FRAGMENTS_PER_BATCH]
        anchors, starts, windows = fragments.where(batch)
        content = fragment_bytes(shelf.data, starts, windows, length)
        fragment_ids = _assign_fragment_ids(anchors, windows, content)
        canonical_indices[batch] = batch[
            np.unique(fragment_ids, return_index=True)[1][fragment_ids]
        ]
    return canonical_indices


def _salt_anchors(anchors: np.ndarray, shelf: int) -> np.ndarray:
    """Salt hot anchors. A few partitions share each salt, each capped at its share of the hot-anchor threshold."""
    order = np.argsort(anchors, kind="stable")
    salts = np.empty(len(anchors), np.uint64)
    sizes = np.diff(run_starts(anchors[order]), append=len(order))
    salts[order] = concat_ranges(np.zeros_like(sizes), sizes) // (
        HOT_ANCHOR_FRAGMENTS // PARTITIONS_PER_SALT
    )
    return splitmix64(anchors + (salts << 32) + shelf // PARTITIONS_PER_SALT)


def _request_candidate_fragments(inbox: pa.Table, post: PacketExchange) -> pa.Table:
    """Request the fragments this bucket needs from their text partitions."""
    candidates = _filter_repeat_candidates(post.read("sightings", inbox))
    requests = post.send(
        "requests",
        get_partition_id(inbox),
        candidates["shelf"],
        candidates,
        bucket=get_partition_id(inbox),
    )
    return pa.concat_tables([requests, post.keep("twins", inbox)])


def _filter_repeat_candidates(records: np.ndarray) -> np.ndarray:
    """Keep records whose anchor occurs in multiple documents, or is salted and so may match in another bucket."""
    order = np.argsort(records["anchor"])
    doc_ids = records["doc_id"][order]
    starts = run_starts(records["anchor"][order])
    in_multiple_docs = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    is_candidate = records["salted"].copy()
    is_candidate[order] |= in_multiple_docs.repeat(np.diff(starts, append=len(order)))
    return records.compress(is_candidate)


def _fetch_fragments(
    shelf: _TextPartition, inbox: pa.Table, post: PacketExchange, length: int
) -> pa.Table:
    requests = post.read("requests", inbox)
    content = fragment_bytes(shelf.data, requests["start"], requests["windows"], length)
    fragments = post.send(
        "fragments", shelf.number, requests["bucket"], requests, content=content
    )
    return pa.concat_tables([fragments, post.keep("twins", inbox)])


def _find_repeats(inbox: pa.Table, post: PacketExchange, length: int) -> pa.Table:
    repeats = []
    salted_fragments = []
    is_unresolved = []
    for fragments, is_duplicate in _iter_duplicate_masks(
        post.read("fragments", inbox), length
    ):
        repeats.append(_window_run_locations(fragments, is_duplicate))
        salted_fragments.append(fragments[fragments["salted"]])
        is_unresolved.append(
            ~is_duplicate[fragments["salted"].repeat(fragments["windows"])]
        )
    output_packets = [post.keep("twins", inbox)]
    if repeats:
        locations, salted_fragments, is_unresolved = map(
            np.concatenate, (repeats, salted_fragments, is_unresolved)
        )
        output_packets.append(
            post.send("repeats", get_partition_id(inbox), locations["shelf"], locations)
        )
        batch_bounds = np.arange(
            FRAGMENTS_PER_BATCH, len(salted_fragments), FRAGMENTS_PER_BATCH
        )
        for batch in zip(
            np.split(salted_fragments, batch_bounds),
            np.split(
                is_unresolved,
                lengths_to_offsets(salted_fragments["windows"])[batch_bounds],
            ),
        ):
            windows, hashes = _explode_windows(*batch, length)
            output_packets.append(
                post.send(
                    "fragments",
                    get_partition_id(inbox),
                    (hashes >> 32) % post.boxes,
                    windows,
                )
            )
    return pa.concat_tables(output_packets)


def _resolve_salted_repeats(
    inbox: pa.Table, post: PacketExchange, length: int
) -> pa.Table:
    """Find duplicate windows across the salts of hot anchors, and forward the repeats already found."""
    flagged_batches = _iter_duplicate_masks(
        _filter_repeat_candidates(post.read("fragments", inbox)), length
    )
    locations = np.concatenate(
        [
            post.read("repeats", inbox),
            *(_window_run_locations(*batch) for batch in flagged_batches),
        ]
    )
    return pa.concat_tables(
        [
            post.send(
                "repeats", get_partition_id(inbox), locations["shelf"], locations
            ),
            post.keep("twins", inbox),
        ]
    )


def _iter_duplicate_masks(
    fragments: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fragments grouped by anchor, each with its ``_flag_duplicate_windows`` mask."""
    fragments = fragments.take(np.argsort(fragments["anchor"]))
    fragment_ids = _assign_fragment_ids(
        fragments["anchor"], fragments["windows"], fragments["content"]
    )
    is_first = np.diff(np.maximum.accumulate(fragment_ids), prepend=-1) > 0
    bounds = np.append(run_starts(fragments["anchor"]), len(fragments))
    symbol_offsets = lengths_to_offsets((fragments["windows"] + length) * is_first)[
        bounds
    ]
    for anchor_slice in slices_by_size(
        symbol_offsets, SHARDS_PER_MERGE * SHARD_SYMBOLS
    ):
        rows = slice(bounds[anchor_slice.start], bounds[anchor_slice.stop])
        yield fragments[rows], _flag_duplicate_windows(
            fragments[rows],
            fragment_ids[rows] - fragment_ids[rows][0],
            is_first[rows],
            length,
        )


def _assign_fragment_ids(
    anchors: np.ndarray, windows: np.ndarray, content: np.ndarray
) -> np.ndarray:
    """Assign ids in order of first appearance. Identical fragments with the same anchor share an id."""
    rows = np.column_stack(
        [
            *(header.copy()[:, None].view(np.uint8) for header in (anchors, windows)),
            content,
        ]
    )
    keys = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return keys.dictionary_encode().indices.to_numpy()


def _flag_duplicate_windows(
    fragments: np.ndarray, fragment_ids: np.ndarray, is_first: np.ndarray, length: int
) -> np.ndarray:
    """Flag each window of each fragment whose repeated interval contains a smaller ``doc_id``."""
    distinct = fragments.compress(is_first)
    sizes = distinct["windows"] + length
    symbols = np.pad(distinct["content"].astype(np.uint16) + 1, ((0, 0), (0, 1)))
    symbols[np.arange(len(sizes)), sizes - 1] = 0
    suffixes, intervals = find_repeated_intervals(
        symbols[np.arange(symbols.shape[1]) < sizes[:, None]], length
    )

    min_doc_by_fragment = distinct["doc_id"].copy()
    np.minimum.at(min_doc_by_fragment, fragment_ids, fragments["doc_id"].copy())
    min_doc_by_interval = np.minimum.reduceat(
        min_doc_by_fragment.repeat(sizes)[suffixes], intervals
    )
    min_doc_by_position = np.empty(len(suffixes), np.int64)
    min_doc_by_position[suffixes] = min_doc_by_interval.repeat(
        np.diff(intervals, append=len(suffixes))
    )
    windows = fragments["windows"]
    return min_doc_by_position[
        concat_ranges(lengths_to_offsets(sizes)[fragment_ids], windows)
    ] < fragments["doc_id"].repeat(windows)


def _window_run_locations(fragments: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return a ``LOCATION_FIELDS`` record for each run of consecutive windows selected by ``mask``."""
    positions = concat_ranges(
        fragments["shelf"].astype(np.int64) << 32 | fragments["start"],
        fragments["windows"],
    )[mask]
    runs = run_starts(positions - np.arange(len(positions)))
    return cast_records(
        runs,
        LOCATION_FIELDS,
        shelf=positions[runs] >> 32,
        start=positions[runs],
        windows=np.diff(runs, append=len(positions)),
    )


def _explode_windows(
    fragments: np.ndarray, mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each selected window as its own fragment, along with the content hash that becomes its anchor."""
    counts = fragments["windows"]
    data = np.append(fragments["content"], np.zeros(length, np.uint8))
    rows = np.arange(len(counts)).repeat(counts)[mask]
    window_offsets = concat_ranges(np.zeros_like(counts), counts)[mask]
    starts = rows * max_fragment_bytes(length) + window_offsets
    exploded = fragments.take(rows)
    hashes = splitmix64(substring_hashes(data, length)[starts])
    exploded["anchor"], exploded["salted"] = hashes, False
    exploded["start"], exploded["windows"] = exploded["start"] + window_offsets, 1
    exploded["content"] = fragment_bytes(data, starts, exploded["windows"], length)
    return exploded, hashes


def _add_local_duplicates(repeats: np.ndarray, duplicates: np.ndarray) -> np.ndarray:
    """Add each local duplicate's windows: all if it is in a later document, otherwise those removed from its original."""
    repeats = repeats.take(np.argsort(repeats["start"]))
    later_duplicates = duplicates[duplicates["is_later"]]
    duplicates = duplicates[~duplicates["is_later"]]
    starts = repeats["start"].astype(np.int64)
    original_starts = duplicates["original"].astype(np.int64)
    ends = starts + repeats["windows"]
    original_ends = original_starts + duplicates["windows"]
    first_overlaps = np.searchsorted(ends, original_starts, side="right")
    overlap_counts = np.searchsorted(starts, original_ends) - first_overlaps
    run_indices = concat_ranges(first_overlaps, overlap_counts)
    duplicate_indices = np.arange(len(duplicates)).repeat(overlap_counts)
    starts = np.maximum(starts[run_indices], original_starts[duplicate_indices])
    ends = np.minimum(ends[run_indices], original_ends[duplicate_indices])
    inherited_repeats = cast_records(
        duplicates[duplicate_indices],
        LOCATION_FIELDS,
        start=starts + (duplicates["start"] - original_starts)[duplicate_indices],
        windows=ends - starts,
    )
    return np.concatenate(
        [repeats, cast_records(later_duplicates, LOCATION_FIELDS), inherited_repeats]
    )


def _remove_spans(
    shelf: _TextPartition, inbox: pa.Table, post: PacketExchange, length: int
) -> pa.Table:
    repeats = _add_local_duplicates(
        post.read("repeats", inbox), post.read("twins", inbox)
    )
    repeats = repeats.take(np.argsort(repeats["start"]))
    starts = repeats["start"].astype(np.int64)
    running_max_end = np.maximum.accumulate(starts + repeats["windows"] + (length - 1))
    rows = shelf.rows_at(starts)
    is_span_start = (starts > np.append(-1, running_max_end)[:-1]) | (
        starts == shelf.offsets[rows]
    )
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]

    span_bounds = np.column_stack([starts, ends]).ravel()
    keep_mask = (np.arange(len(span_bounds) + 1) % 2 == 0).repeat(
        np.diff(span_bounds, prepend=0, append=len(shelf.data))
    )
    span_offsets = np.searchsorted(rows, np.arange(len(shelf.offsets)))
    kept_offsets = (
        shelf.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    ).astype(np.int32)
    kept_buffers = [
        None,
        pa.py_buffer(kept_offsets),
        pa.py_buffer(shelf.data[keep_mask]),
    ]
    spans = pa.StructArray.from_arrays(
        [starts - shelf.offsets[rows], ends - shelf.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": shelf.doc_ids,
            "n_bytes": np.diff(shelf.offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pa.Array.from_buffers(
                pa.binary(), len(shelf.doc_ids), kept_buffers
            ),
        }
    )


def _find_hot_anchors(texts: DataFrame, length: int, min_fragments: int) -> np.ndarray:
    """Detect anchors with about ``min_fragments`` or more by sampling. Return a sparse bitmap (word indices, bits)."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "anchor": split_into_fragments(
                        *text_bytes(batch["piece"]), length
                    ).anchors.view(np.int64)
                }
            )

    min_hits = min(HOT_ANCHOR_SAMPLE_HITS, min_fragments)
    starts = sequence(lit(0), octet_length("text"), lit(SAMPLE_CHUNK_BYTES))
    sampled_starts = F.filter(
        starts,
        lambda start: pmod(xxhash64("doc_id", start), lit(min_fragments)) < min_hits,
    )
    chunk = substring(
        col("text").cast("binary"),
        col("start") + 1,
        lit(SAMPLE_CHUNK_BYTES + length - 1),
    )
    sample = texts.select("text", explode(sampled_starts).alias("start")).select(
        chunk.alias("piece")
    )
    hot_anchors = (
        sample.mapInArrow(extract_anchors, "anchor long")
        .groupBy("anchor")
        .count()
        .where(col("count") >= min_hits)
    )
    word_index = shiftrightunsigned("anchor", 64 - BITMAP_INDEX_BITS)
    hot_bitmap = (
        hot_anchors.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(anchor & 63)))"))
        .toArrow()
    )
    return np.array(
        [column.to_numpy() for column in hot_bitmap.columns], np.int64
    ).view(np.uint64)


def _is_hot_anchor(anchors: np.ndarray, hot_bitmap: np.ndarray) -> np.ndarray:
    words = np.zeros(1 << BITMAP_INDEX_BITS, np.uint64)
    words[hot_bitmap[0]] = hot_bitmap[1]
    return words[anchors >> 64 - BITMAP_INDEX_BITS] >> (anchors & 63) & 1 == 1


def _next_prime(minimum: int) -> int:
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )
