import pickle
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.definitions import sql_definition
from tallyworks.llm import queries
from tallyworks.llm.automaton import Automaton
from tallyworks.llm.contamination import decontaminate, find_contamination
from tallyworks.llm.words import split_normalized_words
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, documents, random_text
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    frame,
    collect_sorted,
    run_sql,
)

# The benchmark items are synthetic.
QUESTION = random_text(1, 20).split()
ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:18])),
    (2, "Öl: forty-two!"),
    (2, "Öl: forty-two!"),
]
ITEMS += [(3, None), (4, " ?! "), (None, "ab ab")]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"é🎁 {', '.join(QUESTION[2:19]).upper()}. {random_text(2, 30)}",
    " ".join(QUESTION[:12]),
    "x" + " ".join(QUESTION[:13]),
    "öl forty two, Öl forty_two",
    f"{random_text(3, 57)} Öl forty two",
    f"{random_text(3, 58)} Öl forty two",
    f"{random_text(4, 3000)} {' '.join(QUESTION)}",
]


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return frame(spark, "item_id long, text string", *ITEMS)


def reference_hits(
    texts: list[str | None], items: list[str | None], ngram_size: int = 13
) -> list[tuple]:
    """Return the word count, matched word positions and matching item indices for each text."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    tokenized_texts = list(map(tokenize, texts))
    ngram_index = defaultdict(list)
    for text_idx, words in enumerate(tokenized_texts):
        for size in range(1, ngram_size + 1):
            for start in range(len(words) - size + 1):
                ngram_index[tuple(words[start : start + size])].append(
                    (text_idx, range(start, start + size))
                )
    results = [(len(words), set(), set()) for words in tokenized_texts]
    for item_idx, words in enumerate(map(tokenize, items)):
        for start in range(max(len(words) - ngram_size, 0) + 1):
            for text_idx, positions in ngram_index.get(
                tuple(words[start : start + ngram_size]), ()
            ):
                results[text_idx][1].update(positions)
                results[text_idx][2].add(item_idx)
    return results


@given(
    *[
        st.lists(
            st.lists(st.sampled_from("aaabbc"), max_size=60).map(" ".join), max_size=6
        )
    ]
    * 2,
    st.integers(1, 7),
)
@settings(deadline=None, database=None, max_examples=200)
def test_automaton_matches_naive_ngram_search(texts, items, ngram_size):
    automaton = Automaton.of(pa.array(items, pa.string()), ngram_size)
    texts = ["d", *texts, " d ".join(items * 3)]
    words, offsets = split_normalized_words(pa.array(texts))
    match_starts, lengths, outputs = automaton.find(words, offsets)
    for start, end, (num_words, positions, item_ids) in zip(
        offsets, offsets[1:], reference_hits(texts, items, ngram_size)
    ):
        mask = (match_starts >= start) & (match_starts < end)
        assert {
            match_start - start + i
            for match_start, size in zip(match_starts[mask], lengths[mask])
            for i in range(size)
        } == positions
        assert (end - start, set(automaton.owners_of(outputs[mask]))) == (
            num_words,
            item_ids,
        )


def test_20mb_benchmark_uses_single_scan_without_shuffle(many_partitions):
    rng = np.random.default_rng(0)
    vocabulary = np.array(random_text(0, 50_000).split())
    sampled_words = vocabulary[rng.zipf(1.2, (50_000, 130)) % len(vocabulary)].tolist()
    items = [
        " ".join(words[: 4 + item_idx % 126])
        for item_idx, words in enumerate(sampled_words)
    ]
    assert sum(map(len, items)) > 20_000_000
    assert len(pickle.dumps(Automaton.of(pa.array(items[:5000]), 13))) < 7 * sum(
        map(len, items[:5000])
    )

    texts = [
        *TEXTS,
        *(
            f"{random_text(n, 9)} {items[n][n % 40 :]}, {items[-n][: n % 300]}"
            for n in range(0, 50_000, 333)
        ),
    ]
    benchmark_df = frame(
        many_partitions, "item_id long, text string", *enumerate(items)
    )
    result_df = find_contamination(
        frame(many_partitions, "doc_id long, text string", *enumerate(texts)),
        benchmark_df,
    )
    assert collect_sorted(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (doc_id, num_words, len(positions), sorted(map(str, item_ids)))
        for doc_id, (num_words, positions, item_ids) in enumerate(
            reference_hits(texts, items)
        )
    ]
    plan = get_executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and not re.search(
        "Exchange|FileScan", plan
    )


def test_job_matches_sql_definition(spark, sample_dir, tmp_path):
    pq.write_table(
        pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table(list(zip(*ITEMS)), ["item_id", "text"]), tmp_path / "benchmark.parquet"
    )
    for input_dir in (sample_dir, str(tmp_path)):
        result_df = queries.benchmark_contamination(spark, input_dir)
        assert_same_rows(
            result_df, run_sql(sql_definition("benchmark_contamination"), input_dir)
        )
    plan = get_executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_span_offsets_refer_to_original_text(spark, benchmark_items):
    texts = [
        TEXTS[len(EDGE_CASE_TEXTS)],
        f"{random_text(5, 100_000)} — Öl, FORTY two…? Öl forty-two",
    ]
    matches = collect_sorted(
        find_contamination(corpus(spark, texts), benchmark_items),
        "doc_id",
        "item_ids",
        "spans",
    )
    assert [
        (item_ids, [texts[doc_id][span.start : span.end] for span in spans])
        for doc_id, item_ids, spans in matches
    ] == [
        (["10", "9"], [", ".join(QUESTION[2:19]).upper()]),
        (["2"], ["Öl forty-two"]),
    ]


def test_question_and_answer_columns_are_matched_independently(spark):
    benchmark_df = frame(
        spark,
        "item_id string, question string, answer string",
        ("q", "why so blue", "light scatters"),
    )
    docs_df = corpus(spark, ["Light scatters.", "blue light"])
    assert collect_sorted(
        find_contamination(docs_df, benchmark_df, ("question", "answer")),
        "doc_id",
        "n_hit",
    ) == [(0, 2), (1, 0)]


def test_sharded_benchmark_matches_single_automaton(spark, benchmark_items):
    docs_df = corpus(spark, TEXTS * 2)
    sharded_df = find_contamination(docs_df, benchmark_items, automaton_bytes=60)
    assert collect_sorted(sharded_df) == collect_sorted(
        find_contamination(docs_df, benchmark_items)
    )


def test_five_percent_threshold_is_inclusive_and_clean_rows_are_unchanged(
    spark, benchmark_items
):
    clean_rows = [(None, None), (1, TEXTS[-2]), (1, TEXTS[-2])]
    docs_df = documents(spark, *clean_rows, (1, TEXTS[-3]), (None, TEXTS[-3]))
    assert collect_sorted(decontaminate(docs_df, benchmark_items)) == collect_sorted(
        documents(spark, *clean_rows)
    )
    assert decontaminate(docs_df, benchmark_items.limit(0)).count() == 5
    assert decontaminate(corpus(spark, []), benchmark_items).isEmpty()
