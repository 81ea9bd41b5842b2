import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.definitions import sql_definition
from tallyworks.llm import queries
from tallyworks.llm.bitmaps import from_bitmap, to_bitmap
from tallyworks.llm.lines import apply_bitmaps, drop_repeated_lines, build_keep_bitmaps
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, documents, random_text
from tests.support import (
    assert_same_rows,
    collect_sorted,
    run_sql,
    inject_task_failures,
)

FOOTER = "Subscribe to our made-up newsletter for more stories"
COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")


def reference_line_dedup(rows, min_chars=40, min_documents=5, select_retained_id=max):
    """Return the expected deduplication result for each row, using an in-memory index of all lines."""

    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line, doc_ids in zip(
                lines, (doc_ids_by_line[normalize(line)] for line in lines)
            )
            if len(normalize(line)) < min_chars
            or len(doc_ids) < min_documents
            or doc_id == select_retained_id(doc_ids)
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sorted(results)


@given(st.sets(st.integers(0, 40) | st.integers(0, 40_000)), st.integers(0, 20))
def test_bitmap_round_trip(dropped_positions, n_trailing):
    n_lines = max(dropped_positions, default=-1) + 1 + n_trailing
    keep_mask = from_bitmap(
        to_bitmap(np.array(list(dropped_positions), np.int32)), n_lines
    )
    assert (
        len(keep_mask) == n_lines
        and set(np.flatnonzero(~keep_mask)) == dropped_positions
    )


def test_bitmap_uses_smaller_encoding():
    assert len(to_bitmap(np.arange(1_000_000, 3_000_000))) == 7
    assert len(to_bitmap(np.arange(1, 8000, 2))) == 1001


def test_repeated_lines_query_matches_reference_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    expected = reference_line_dedup(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert sum(row[2] for row in expected) > 0
    digests = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    ]
    result_df = queries.repeated_lines(spark, sample_dir)
    assert collect_sorted(result_df) == digests
    assert_same_rows(result_df, run_sql(sql_definition("repeated_lines"), sample_dir))


def test_dedup_requires_at_least_five_documents_and_forty_characters(spark):
    common = "é" * 40
    rare = "r" * 40
    short = "é" * 39
    texts = [f"{common}\n{rare}\n{rare}\n {short} "] * 4 + [
        f"{short}\n{common}\n{common}"
    ]
    assert collect_sorted(drop_repeated_lines(corpus(spark, texts)), *COLUMNS) == [
        *((doc_id, 4, 1, f"{rare}\n{rare}\n {short} ") for doc_id in range(4)),
        (4, 3, 0, texts[4]),
    ]


def test_normalizes_only_ascii_case_and_whitespace(spark):
    line = f"{FOOTER} é"
    texts = [
        line.upper(),
        f" {line}",
        f"\t{line}\r",
        f"{FOOTER.upper()} é",
        f"\x0b{line}\x0c ",
        line,
        line,
    ]
    assert [
        row[1]
        for row in collect_sorted(
            drop_repeated_lines(corpus(spark, texts)), "doc_id", "n_dropped"
        )
    ] == [
        *(0, 0),
        *(1, 1, 1, 1),
        0,
    ]


@pytest.mark.parametrize(
    ("min_documents", "keep_newest"), [(5, True), (2, False), (1, True), (40, True)]
)
def test_deduplicates_lines_across_partitions_and_batches(
    many_partitions, min_documents, keep_newest
):
    many_partitions.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(min_documents)
    pool = [random_text(seed, 3) for seed in range(150)]
    weights = [60, *(1 / rank for rank in range(1, 150))]
    rows = [
        (doc_id, "\n".join(rng.choices(pool, weights, k=3) + rng.choices(pool, k=6)))
        for doc_id in range(-20, 100)
    ]
    rows += [(100, "\n".join([pool[0]] * 150)), (-21, "\n".join([pool[1]] * 150))]
    docs_df = documents(many_partitions, *rows)
    bitmaps_df = build_keep_bitmaps(
        docs_df, 10, min_documents, keep_newest, lines_per_task=40
    )
    expected = reference_line_dedup(
        rows, 10, min_documents, max if keep_newest else min
    )
    assert collect_sorted(apply_bitmaps(docs_df, bitmaps_df), *COLUMNS) == expected


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = "\n".join(FOOTER if i % 3 else str(i) for i in range(200_000))
    rows = list(
        enumerate([long_text, *EDGE_CASE_TEXTS * 5, *[f"\n{FOOTER}\n"] * 4, FOOTER])
    )
    assert collect_sorted(
        drop_repeated_lines(documents(spark, *rows)), *COLUMNS
    ) == reference_line_dedup(rows)


def test_duplicate_ids_count_once_and_null_id_rows_are_unchanged(spark):
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (1, f"own\n{FOOTER}"),
        (2, FOOTER),
        (3, FOOTER),
        (4, FOOTER),
    ]
    for rows_with_ids in (rows, [*rows, (5, FOOTER)]):
        result = collect_sorted(
            drop_repeated_lines(documents(spark, *rows_with_ids, (None, FOOTER))),
            *COLUMNS,
        )
        assert result == [(None, 1, 0, FOOTER), *reference_line_dedup(rows_with_ids)]


def test_bitmaps_store_no_text_and_skip_modified_documents(spark):
    bitmaps_df = build_keep_bitmaps(corpus(spark, [f"own\n{FOOTER}"] * 5))
    assert bitmaps_df.columns == ["doc_id", "row_key", "n_dropped", "keep"]
    assert collect_sorted(bitmaps_df, "doc_id") == [(0,), (1,), (2,), (3,)]
    result_df = apply_bitmaps(
        corpus(spark, [f"own\n{FOOTER}", "own\nrewritten"]), bitmaps_df
    )
    assert collect_sorted(result_df, "doc_id", "text") == [
        (0, "own"),
        (1, "own\nrewritten"),
    ]


def test_task_failures_do_not_change_results(spark):
    rows = [(doc_id, f"{random_text(doc_id, 12)}\n{FOOTER}") for doc_id in range(30)]
    assert collect_sorted(
        drop_repeated_lines(inject_task_failures(documents(spark, *rows))), *COLUMNS
    ) == reference_line_dedup(rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(drop_repeated_lines(corpus(spark, []))) == []
