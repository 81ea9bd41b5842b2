import os
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.definitions import sql_definition
from tallyworks.llm import queries, repeats
from tallyworks.llm.bwt import merge_transforms, build_shard_suffix_array
from tallyworks.llm.fragments import split_into_fragments, max_fragment_windows
from tallyworks.llm.packets import PacketExchange
from tallyworks.llm.repeats import remove_repeats
from tallyworks.llm.tasks import lengths_to_offsets
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, documents, random_text
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted,
    run_sql,
    inject_task_failures,
)

SHARDS = st.lists(
    st.lists(st.lists(st.integers(1, 2), max_size=40), min_size=1, max_size=5),
    min_size=1,
    max_size=4,
)


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_ids, result = {}, []
    for doc_id, text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            removed[start : start + length] |= (
                first_doc_ids.setdefault(text[start : start + length], doc_id) < doc_id
            )
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        deduplicated = np.frombuffer(text, np.uint8)[~removed].tobytes()
        result.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduplicated)
        )
    return sorted(result)


def make_overlapping_docs(seed: int) -> list[tuple]:
    """Build documents from random slices of a few passages, so repeats start and end at arbitrary offsets."""
    rng = random.Random(seed)
    passages = [
        random_text(1, 40, "abé"),
        random_text(2, 40),
        "🎁" * 40,
        "ab" * 80,
        "\0" * 90,
    ]

    def random_slice() -> str:
        return rng.choice(passages)[rng.randrange(60) :][: rng.randrange(130)]

    rows = [
        (doc_id, "".join(random_slice() for _ in range(rng.randrange(6))))
        for doc_id in rng.sample(range(-500, 500), 120)
    ]
    return [
        *rows,
        *enumerate(EDGE_CASE_TEXTS * 2, 1000),
        rows[0],
        (rows[1][0], passages[1]),
        (None, passages[1]),
    ]


@given(SHARDS, st.integers(2, 45))
@settings(deadline=None, database=None, max_examples=200)
def test_merge_transforms_sorts_all_suffixes_and_returns_lcp_array(shards, limit):
    transforms, suffixes = [], []
    for strings in shards:
        symbols = np.array(
            [symbol for string in strings for symbol in (*string, 0)], np.uint16
        )
        shard_suffixes = [
            string[start:][:limit]
            for string in strings
            for start in range(len(string) + 1)
        ]
        suffix_array = build_shard_suffix_array(symbols)
        transforms.append(symbols[suffix_array - 1])
        suffixes += [shard_suffixes[position] for position in suffix_array]
    interleave, lcp = merge_transforms(transforms, limit)
    merged = [suffixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(suffixes))) and merged == sorted(
        suffixes
    )
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([[], *merged], merged)
    ]


@pytest.mark.parametrize("length", [2, 9, 50, 120])
def test_fragments_cover_each_window_once_and_equal_windows_share_an_anchor(length):
    texts = [(text or "").encode() for _, text in make_overlapping_docs(0)] + [
        random_text(5, 12_000).encode()
    ] * 2
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    anchor_by_window, starts = {}, []
    for anchor, first, n_windows in zip(
        *split_into_fragments(np.frombuffer(data, np.uint8), offsets, length)
    ):
        assert 1 <= n_windows <= max_fragment_windows(length)
        starts += range(first, first + n_windows)
        assert {
            anchor_by_window.setdefault(data[start : start + length], anchor)
            for start in starts[-n_windows:]
        } == {anchor}
    assert starts == [
        start
        for begin, end in zip(offsets, offsets[1:])
        for start in range(begin, end - length + 1)
    ]


def test_exchange_delivers_to_many_receivers_with_few_packets(spark):
    fields = [("number", "<i8"), ("content", "u1", (3,))]
    exchange = PacketExchange(10_000, {"notes": fields})
    receivers = np.arange(0, 10_000, 20)
    records = np.array(
        [(-receiver, (receiver % 256, 0, 255)) for receiver in receivers], fields
    )
    packets = exchange.send("notes", 9999, receivers, records)
    assert len(packets) < 100

    def decode_packets(group: pa.Table) -> pa.Table:
        decoded = exchange.read("notes", group)
        return pa.table(
            {
                "box": group["box"],
                "number": decoded["number"],
                "content": list(map(bytes, decoded["content"])),
            }
        )

    received_df = exchange.deliver(spark.createDataFrame(packets)).applyInArrow(
        decode_packets, "box int, number long, content binary"
    )
    assert collect_sorted(received_df) == [
        (receiver, -receiver, bytes([receiver % 256, 0, 255])) for receiver in receivers
    ]


@pytest.mark.parametrize(
    ("length", "crowded_fragments", "direct_boxes"),
    [(50, 20_000, 99), (7, 20, 99), (50, 4, 3)],
)
def test_remove_repeats_matches_reference_with_and_without_salting_and_relays(
    many_partitions, monkeypatch, length, crowded_fragments, direct_boxes
):
    monkeypatch.setattr("tallyworks.llm.repeats.SHARD_SYMBOLS", 100)
    monkeypatch.setattr("tallyworks.llm.packets.DIRECT_BOXES", direct_boxes)
    rows = make_overlapping_docs(length)
    result = remove_repeats(
        documents(many_partitions, *rows), length, 1500, crowded_fragments
    )
    assert collect_sorted(result) == reference_remove_repeats(rows, length)


def test_matches_require_fifty_bytes_within_one_original_document(spark):
    text = random_text(1, 100)
    long_text = random_text(2, 40_000)
    texts = [
        text[:60],
        text[60:120],
        text[11:60] + "#",
        text[30:90],
        text[10:115],
        text[50:100],
        long_text,
        long_text[-70:],
    ]
    result = collect_sorted(remove_repeats(inject_task_failures(corpus(spark, texts))))
    assert result == reference_remove_repeats(list(enumerate(texts)), 50)
    assert [spans for _, _, spans, _ in result] == [
        [],
        [],
        [],
        [],
        [(0, 105)],
        [(0, 50)],
        [],
        [(0, 70)],
    ]


def test_long_repetitive_texts_match_reference_without_bucket_skew(spark):
    separator = "=" * 250_000
    numbered_text = "".join(f"{'=' * 40}{number:05}" for number in range(3000))
    rows = [
        *enumerate(
            [
                separator[:60],
                numbered_text,
                separator,
                f"{numbered_text[::-1]}{separator}",
                separator,
                "-" * 100_000,
                "-+" * 50_000,
            ]
        ),
        (1, separator),
    ]
    docs_df = documents(spark, *rows)
    assert collect_sorted(
        remove_repeats(docs_df, crowded_fragments=1000)
    ) == reference_remove_repeats(rows, 50)

    doc_ids, texts = zip(*rows)
    exchange = PacketExchange(101, repeats._record_layouts(50))
    partition = pa.table({"box": [0] * len(rows), "doc_id": doc_ids, "text": texts})
    packets = repeats._emit_occurrences(
        repeats._TextPartition(partition),
        repeats._find_hot_anchors(docs_df, 50, 1000),
        exchange,
        50,
    )
    bucket_sizes = np.unique(
        exchange.read("sightings", packets)["anchor"], return_counts=True
    )[1]
    assert bucket_sizes.max() <= 2500 < len(separator) // max_fragment_windows(50)


def test_handles_empty_corpus_and_empty_texts(spark):
    assert remove_repeats(corpus(spark, [])).isEmpty()
    assert collect_sorted(remove_repeats(corpus(spark, [None, ""]))) == [
        (0, 0, [], b""),
        (1, 0, [], b""),
    ]


def test_job_matches_sql_definition_and_scans_input_once(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(result, run_sql(sql_definition("repeated_passages"), sample_dir))
    assert get_executed_plan(result).count("FileScan") == 1
