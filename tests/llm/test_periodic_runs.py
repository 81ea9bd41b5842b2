import hashlib
import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries, suffix_classes
from tallyworks.llm.periodic_runs import find_periodic_runs
from tallyworks.llm.suffix_classes import find_maximal_runs, build_suffix_array
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, documents, random_text
from tests.support import get_executed_plan, collect_sorted, inject_task_failures


def reference_runs(words, min_words=12):
    """Find periodic runs by brute force. Periods are tried in ascending order, so each run gets its smallest period."""
    word_ids = {word: word_id for word_id, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(min_words, 2 * period)
        for span in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    return (
        doc_id,
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if longest_run
            else [None] * 4
        ),
        hashlib.sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in runs
            ).encode()
        ).hexdigest(),
        hashlib.sha256(
            b" ".join(
                word for i, word in enumerate(words) if i not in dropped_positions
            )
        ).hexdigest(),
    )


def split_words(text):
    return (text or "").encode().split()


def run_maximal_runs(symbols, min_length):
    return list(
        map(tuple, find_maximal_runs(np.array([*symbols, -1]), min_length).tolist())
    )


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    terminated = [*symbols, -1]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=6), st.integers(1, 6)),
        max_size=8,
    ),
    st.integers(2, 13),
)
def test_runs_match_brute_force_reference(repetitions, min_length):
    symbols = [
        symbol for pattern, n_repeats in repetitions for symbol in pattern * n_repeats
    ]
    with mock.patch.object(suffix_classes, "BLOCK_POSITIONS", 3):
        assert run_maximal_runs(symbols, min_length) == reference_runs(
            symbols, min_length
        )


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(3000),
        [i.bit_count() % 2 for i in range(3000)],
        ([0] * 1500 + [1]) * 3,
    ],
    ids=["fibonacci", "thue-morse", "nested"],
)
def test_runs_match_reference_on_highly_repetitive_sequences(symbols):
    assert run_maximal_runs(symbols, 12) == reference_runs(symbols)


def test_collapses_run_to_first_period(spark):
    texts = [
        "so  it\tgoes " + "on and\n" * 6 + "on for ever",
        "a b " * 5 + "a",
        "x " * 12,
        "x " * 11 + "X",
    ]
    assert collect_sorted(find_periodic_runs(corpus(spark, texts))) == [
        (0, 18, [(3, 13, 2)], "so it goes on and for ever"),
        (1, 11, [], texts[1]),
        (2, 12, [(0, 12, 1)], "x"),
        (3, 12, [], texts[3]),
    ]


def test_periodic_runs_query_matches_reference_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    expected = [
        reference_summary(row["doc_id"], split_words(row["text"]))
        for row in sample_documents
    ]
    assert sum(row[1] for row in expected) > 0
    assert collect_sorted(queries.periodic_runs(spark, sample_dir)) == expected


def test_processes_rows_independently_with_edge_cases_ties_and_duplicates(spark):
    rng = random.Random(1)
    tied_text = "a b c " * 4 + "| " + "d " * 12
    texts = [
        *EDGE_CASE_TEXTS,
        tied_text,
        "q " * 7,
        "q " * 7,
        *(" ".join(rng.choices("ab", k=200)) for _ in range(20)),
    ]
    rows = [(None, tied_text), *enumerate(texts), (50, tied_text), (50, tied_text)]
    result_df = queries.describe_runs(inject_task_failures(documents(spark, *rows)))
    assert collect_sorted(result_df) == [
        reference_summary(doc_id, split_words(text)) for doc_id, text in rows
    ]
    assert collect_sorted(result_df.where("doc_id = 50"), "start", "period") == [
        (0, 3),
        (0, 3),
    ]


def test_very_long_texts_are_not_truncated(spark):
    pattern = random_text(1, 40_000)
    texts = [
        f"opening {pattern} {pattern} {pattern} closing",
        ("la " * 100_000 + "di ") * 2,
    ]
    assert collect_sorted(
        find_periodic_runs(corpus(spark, texts)), "doc_id", "runs", "collapsed"
    ) == [
        (0, [(1, 120_000, 40_000)], f"opening {pattern} closing"),
        (1, [(0, 100_000, 1), (0, 200_002, 100_001), (100_001, 100_000, 1)], "la di"),
    ]


def test_query_plan_has_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(queries.periodic_runs(spark, sample_dir))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(find_periodic_runs(corpus(spark, []))) == []
