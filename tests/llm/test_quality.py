import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.llm import queries
from tallyworks.llm.binomial import upper_bound
from tallyworks.llm.quality import (
    certify_cutoffs,
    evaluate_quality,
    filter_by_quality,
    quality_signals,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text
from tests.support import get_executed_plan, frame, collect_sorted

SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
SIGNALS_SCHEMA = (
    "doc_id long, row_key long, stratum string, base_failed boolean, severity double"
)
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    word_pattern = re.compile("[^ \t\n\x0b\x0c\r]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signal_counts_match_reference(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        "x\n\nx\n \n \nx\r\nx",
        "#*$%&|<>!",
        random_text(3, 49),
        random_text(3, 50),
    ]
    texts += [half_repeated, f"{random_text(4, 60_000)} {random_text(4, 7)}", "x"]
    signals_df = quality_signals(
        documents(
            spark, *((n, text, None) for n, text in enumerate(texts)), columns=SCHEMA
        )
    )
    assert collect_sorted(signals_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *reference_counts(text)) for n, text in enumerate(texts)
    ]
    assert not re.search(
        "Python|Arrow|Pandas",
        signals_df._jdf.queryExecution().optimizedPlan().toString(),
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 59), (3, 100), (49, 50), (2000, 100_000)]
)
def test_binomial_tail_at_upper_bound_equals_significance_level(spark, events, trials):
    counts_df = frame(
        spark, "events long, trials long", (events, trials), (5, 5), (0, 0)
    )
    [(rate,), *trivial_bounds] = collect_sorted(
        counts_df.select(upper_bound(col("events"), col("trials"), 0.01))
    )
    log_coefficients = (math.log(math.comb(trials, k)) for k in range(events + 1))
    tail = sum(
        math.exp(c + k * math.log(rate) + (trials - k) * math.log1p(-rate))
        for k, c in enumerate(log_coefficients)
    )
    assert tail == pytest.approx(0.01, rel=1e-6)
    assert trivial_bounds == [(1,), (1,)]


def test_tolerances_and_filter_decisions_match_reference(spark):
    def compute_severity(text: str) -> float:
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = (
            reference_counts(text)
        )
        ratios = [
            n_symbols / n_words / 0.1,
            n_dup_lines / len(text.split("\n")) / 0.3,
            n_repeat_words / n_words / 0.2,
        ]
        return max(
            *ratios,
            sum(map(str.isupper, text)) / word_chars / 0.2,
            (word_chars / n_words - 7) / 3,
            4 - word_chars / n_words,
        )

    def is_certified(n_false_rejections: int, n_good: int) -> bool:
        return (
            sum(
                math.comb(n_good, k) * 0.05**k * 0.95 ** (n_good - k)
                for k in range(n_false_rejections + 1)
            )
            <= 0.05 / 3
        )

    rng = np.random.default_rng(0)
    rows = []
    labels = {}
    for lang, n_docs, noise in (("a", 700, 1), (None, 500, 4), ("few", 60, 1)):
        for is_good in rng.random(n_docs) < 0.8:
            text = random_text(len(rows), 97 if len(rows) % 40 else 20) + "#" * int(
                rng.exponential(noise if is_good else 30)
            )
            labels[len(rows)] = int(is_good) if len(rows) % 4 else None
            rows.append((len(rows), text, lang))
    severities = {
        doc_id: compute_severity(text)
        for doc_id, text, _ in rows
        if not reference_counts(text)[-1]
    }
    tolerances = {}
    for lang in ("a", None, "few"):
        stratum_rows = [
            (labels[doc_id], severity)
            for doc_id, severity in severities.items()
            if rows[doc_id][2] == lang
        ]
        candidates = []
        for tolerance in (2 ** (step / 2) for step in range(-6, 7)):
            rejected = Counter(
                label for label, severity in stratum_rows if severity > tolerance
            )
            if rejected[0] > rejected[1] and is_certified(
                rejected[1], sum(label == 1 for label, _ in stratum_rows)
            ):
                candidates.append((rejected[0] - rejected[1], tolerance))
        tolerances[lang] = max(candidates, default=(0, None))[1]
    assert tolerances["a"] < tolerances[None] and tolerances["few"] is None

    result_df = evaluate_quality(
        documents(spark, *rows, columns=SCHEMA),
        frame(spark, LABELS_SCHEMA, *labels.items()),
    )
    assert collect_sorted(result_df, "doc_id", "tolerance", "kept") == [
        (
            doc_id,
            tolerances[lang],
            doc_id in severities
            and severities[doc_id] <= (tolerances[lang] or math.inf),
        )
        for doc_id, _, lang in rows
    ]


def test_false_rejection_rate_is_bounded_per_stratum_and_more_strata_need_more_labels(
    spark,
):
    # Good documents have exponential severities, so the true false rejection rate at tolerance t is exp(-t).
    # Bad documents push the selection towards small t.
    rng = np.random.default_rng(0)
    rows = []
    labels = []
    for stratum in range(40):
        for label, severities in (
            (1, rng.exponential(size=900)),
            (0, rng.uniform(0, 10, 300)),
        ):
            for severity in severities:
                labels.append((len(rows), label))
                rows.append((len(rows), 0, f"s{stratum}", False, severity))
    cutoffs = certify_cutoffs(
        frame(spark, SIGNALS_SCHEMA, *rows), frame(spark, LABELS_SCHEMA, *labels)
    ).collect()
    assert len(cutoffs) == 40
    assert all(
        math.exp(-row.tolerance) <= row.false_rejection_bound <= 0.05 for row in cutoffs
    )

    # 59 good documents with no false rejections certify a 5% bound at significance level 0.05, but not at 0.025.
    separable_rows = [(n, 0, "a", False, 9.0 * (n == 59)) for n in range(60)]
    labels = frame(spark, LABELS_SCHEMA, *((n, int(n != 59)) for n in range(61)))
    assert collect_sorted(
        certify_cutoffs(frame(spark, SIGNALS_SCHEMA, *separable_rows), labels),
        "stratum",
        "tolerance",
    ) == [("a", 8)]
    assert certify_cutoffs(
        frame(spark, SIGNALS_SCHEMA, *separable_rows, (60, 0, "b", False, 0.0)), labels
    ).isEmpty()


def test_strata_with_too_few_labels_apply_only_base_rules(spark):
    uppercase_text = random_text(0, 60).upper()
    rows = [(n, random_text(n, 60), None) for n in range(100)] + [
        (100, uppercase_text, None),
        (101, uppercase_text, "rare"),
    ]
    edge_case_rows = [
        (102, None, None),
        (None, uppercase_text, None),
        (None, random_text(1, 60), None),
        (0, uppercase_text, None),
        rows[1],
    ]
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        *((n, int(n < 100)) for n in range(2, 102)),
        (5, 0),
        (102, None),
        (None, 1),
    )
    docs_df = documents(spark, *rows, *edge_case_rows, columns=SCHEMA)
    filtered_df = filter_by_quality(docs_df, labels_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "hashpartitioning" not in get_executed_plan(filtered_df)
    )
    assert Counter(collect_sorted(filtered_df, "doc_id", "text", "lang")) == Counter(
        [*rows[:100], rows[101], edge_case_rows[2], rows[1]]
    )


def test_handles_empty_document_and_label_tables(spark):
    assert evaluate_quality(
        documents(spark, columns=SCHEMA), frame(spark, LABELS_SCHEMA, (1, 1))
    ).isEmpty()
    unlabelled_df = evaluate_quality(
        documents(spark, (1, random_text(0, 60).upper(), "en"), columns=SCHEMA),
        frame(spark, LABELS_SCHEMA),
    )
    assert collect_sorted(unlabelled_df, "kept", "tolerance") == [(True, None)]


def test_quality_rules_query_matches_reference_counts_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    result = collect_sorted(
        queries.quality_rules(spark, sample_dir), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert [row[:-1] for row in result] == [
        (row["doc_id"], *reference_counts(row["text"])) for row in sample_documents
    ]
    assert {row[-2:] for row in result} == {
        (True, False),
        (False, False),
        (False, True),
    }
