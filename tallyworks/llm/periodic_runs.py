"""Detect consecutively repeated word sequences, which are typical of broken templates and generated text.

Each text is treated as a sequence of words, and all runs of any period are found exactly (see ``suffix_classes``).
Runs never span texts, so this is one scan without a shuffle, and a failed task recomputes only its own rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyworks.llm.corpus import select_texts
from tallyworks.llm.suffix_classes import find_maximal_runs
from tallyworks.llm.tasks import lengths_to_offsets, slices_by_size
from tallyworks.llm.words import split_words

MIN_WORDS = 12
# Texts are indexed in batches of up to about this size, so their arrays fit in the CPU cache.
BATCH_BYTES = 256 << 10
RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` (sorted by start, then period) and ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a periodic span of at least
    ``min_words`` words, and at least twice its smallest period, that cannot be extended in either direction. Runs
    may overlap or be nested. ``collapsed`` omits the words of each run after its first period,
    and joins the remaining words with single spaces.

    A null or empty text has no words or runs and collapses to an empty string. Texts are never truncated,
    and memory use is linear in the word count. Rows are processed independently, including duplicates and rows
    with a null id. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    def detect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()),
                BATCH_BYTES,
            ):
                yield _with_runs(batch[row_slice], min_words)

    return select_texts(documents).mapInArrow(detect_runs, RESULT_SCHEMA)


def _with_runs(rows: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    words, offsets = split_words(rows["text"])
    starts, lengths, periods = find_maximal_runs(
        _encode_symbols(words, offsets), min_words
    ).T
    run_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    row_indices = np.arange(len(rows)).repeat(np.diff(run_offsets))
    starts = starts - row_indices

    start_counts, end_counts = (
        np.bincount(starts + shift, minlength=len(words) + 1)
        for shift in (periods, lengths)
    )
    keep_mask = (start_counts - end_counts).cumsum()[:-1] == 0
    retained_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets].astype(np.int32), words.filter(keep_mask)
    )
    runs = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], lengths, periods], ["start", "length", "period"]
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": np.diff(offsets),
            "runs": pa.ListArray.from_arrays(run_offsets.astype(np.int32), runs),
            "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
        }
    )


def _encode_symbols(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Encode all texts as one integer sequence, giving each a disjoint alphabet and a unique end sentinel."""
    encoded = words.dictionary_encode()
    bases = np.arange(len(offsets) - 1) * (len(encoded.dictionary) + 1)
    return np.insert(
        bases.repeat(np.diff(offsets)) + encoded.indices.to_numpy() + 1,
        offsets[1:],
        bases,
    )
