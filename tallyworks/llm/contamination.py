"""Find benchmark questions and answers in a corpus using a single Aho-Corasick automaton (see ``automaton``).

The automaton contains every word n-gram of every benchmark item, normalised as in ``words``. Each text
is normalised the same way and scanned once, and its matches are mapped back to the original text.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyworks.llm.automaton import Automaton
from tallyworks.llm.corpus import staged
from tallyworks.llm.tasks import lengths_to_offsets, once_per_worker, slices_by_size
from tallyworks.llm.words import split_normalized_words, find_word_spans

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Limits the data collected and broadcast. Each benchmark byte needs about 6 bytes per worker, and 20 during the build.
MAX_AUTOMATON_BYTES = 128 << 20
BATCH_BYTES = 2 << 20
HITS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word: long, n_words: long, start: long, end: long>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each row.

    Each of a benchmark row's ``fields``, such as its question and answer, yields n-grams of ``ngram_size``
    words tagged with the row's ``item_id``; a shorter field yields one n-gram, and a field without words yields
    none. A word inside any matched n-gram counts as a hit, and a text is contaminated when at least
    ``threshold_percent`` of its words are hits. ``spans`` are runs of such words, with ``start`` and ``end`` as character
    offsets in the original text. ``item_ids`` are sorted as strings; items with a null id match but are not listed.

    A null or empty text has no words and is clean, as is every text if the benchmark is empty. Each row is
    evaluated independently and in full, including very long rows, duplicates and rows with a null id. Other columns
    are ignored regardless of their names, and empty input returns no rows. The corpus is scanned once and never
    shuffled. The benchmark is sharded only if it exceeds ``automaton_bytes`` and would not fit in worker memory,
    at the cost of one scan per shard.
    """
    scanned = _scan_documents(
        documents.select("doc_id", "text"),
        benchmark,
        fields,
        ngram_size,
        automaton_bytes,
    )
    return scanned.select(
        "row.doc_id",
        "hits.*",
        _is_contaminated(threshold_percent).alias("contaminated"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    scanned = _scan_documents(documents, benchmark, fields, ngram_size, automaton_bytes)
    return scanned.where(~_is_contaminated(threshold_percent)).select("row.*")


def _is_contaminated(threshold_percent: int) -> Column:
    return (col("hits.n_hit") > 0) & (
        100 * col("hits.n_hit") >= threshold_percent * col("hits.n_words")
    )


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    ngram_size: int,
    max_bytes: int,
) -> DataFrame:
    """Return each ``row`` with its ``hits``. The scan for the final benchmark shard merges the hits from all shards."""
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("item")
    )
    items = items.dropna(subset=["item"]).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("item"))).first()[0] or 1) / max_bytes
    )
    shard_col = pmod(xxhash64("item_id", "item"), lit(num_shards))

    text = col("row.text")
    null_hits = lit(None).cast(StructType.fromDDL(HITS_SCHEMA))
    rows = docs.select(struct("*").alias("row")).withColumn("digest", sha2(text, 256))

    def scan_shard(shard: int, prior: Column) -> Column:
        return _build_scan_udf(items.where(shard_col == shard), ngram_size)(
            text, prior["spans"], prior["item_ids"]
        ).alias("hits")

    if num_shards == 1:
        return rows.select("row", scan_shard(0, null_hits))
    shard_hits = (
        staged(rows.select("digest", scan_shard(i, null_hits)).where("hits.n_hit > 0"))
        for i in range(1, num_shards)
    )
    agg_exprs = (
        flatten(collect_set(f"hits.{name}")).alias(name)
        for name in ("spans", "item_ids")
    )
    prior_hits = staged(
        reduce(DataFrame.union, shard_hits)
        .groupBy("digest")
        .agg(struct(*agg_exprs).alias("earlier"))
    )
    return rows.join(prior_hits, "digest", "left").select(
        "row", scan_shard(0, col("earlier"))
    )


def _build_scan_udf(items: DataFrame, ngram_size: int) -> Callable[..., Column]:
    spark, table = items.sparkSession, items.toArrow()
    get_automaton = once_per_worker(
        spark, Automaton, *Automaton.of(table["item"], ngram_size)
    )
    get_item_ids = once_per_worker(
        spark, lambda chunks: chunks.combine_chunks(), table["item_id"]
    )
    return_type = to_arrow_type(StructType.fromDDL(HITS_SCHEMA))

    def scan(texts: pa.Array, prior_spans: pa.Array, prior_ids: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        chunks = slices_by_size(
            lengths_to_offsets(pc.binary_length(texts).to_numpy()), BATCH_BYTES
        )
        matches = (
            row
            for chunk in chunks
            for row in _find_matches(get_automaton(), get_item_ids(), texts[chunk])
        )
        rows = zip(texts, matches, prior_spans.to_pylist(), prior_ids.to_pylist())
        return pa.array(
            [_merge_hits(text, *current, *prior) for text, current, *prior in rows],
            return_type,
        )

    # The UDF is deterministic; marking it otherwise only stops the optimiser from evaluating it once per reference.
    return arrow_udf(scan, HITS_SCHEMA).asNondeterministic()


def _find_matches(
    automaton: Automaton, item_ids: pa.Array, texts: pa.Array
) -> Iterator[tuple[int, list, list]]:
    """Yield each text's word count, the first word index and length of each matched n-gram, and the matching item ids."""
    words, offsets = split_normalized_words(texts)
    match_starts, lengths, outputs = automaton.find(words, offsets)
    bounds = np.searchsorted(match_starts, offsets).tolist()
    offsets = offsets.tolist()
    for start, end, match_slice in zip(
        offsets, offsets[1:], map(slice, bounds, bounds[1:])
    ):
        if match_slice.start == match_slice.stop:
            yield end - start, [], []
        else:
            matches = list(
                zip(
                    (match_starts[match_slice] - start).tolist(),
                    lengths[match_slice].tolist(),
                )
            )
            yield end - start, matches, item_ids.take(
                automaton.owners_of(outputs[match_slice])
            ).drop_null().to_pylist()


def _merge_hits(
    text: pa.Scalar,
    n_words: int,
    matches: list,
    item_ids: list,
    prior_spans: list | None,
    prior_ids: list | None,
) -> dict:
    """Build a text's ``HITS_SCHEMA`` record, merging its matches with those from other benchmark shards."""
    intervals: list[list[int]] = []
    for start, length in sorted(
        matches + [(span["first_word"], span["n_words"]) for span in prior_spans or ()]
    ):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], start + length)
        else:
            intervals.append([start, start + length])
    word_spans = find_word_spans(text.as_py()) if intervals else []
    return {
        "n_words": n_words,
        "n_hit": sum(stop - start for start, stop in intervals),
        "item_ids": sorted({*item_ids, *(prior_ids or ())}),
        "spans": [
            {
                "first_word": start,
                "n_words": stop - start,
                "start": word_spans[start][0],
                "end": word_spans[stop - 1][1],
            }
            for start, stop in intervals
        ],
    }
