import math
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.llm import language, queries
from tallyworks.llm.language import (
    LANE_BYTES,
    SuffixAutomaton,
    cross_entropies,
    identify_languages,
    sample_languages,
)
from tests.llm.samples import corpus, documents, random_text
from tests.support import collect_sorted

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with different alphabets.
ALPHABETS = {"north": "abcdeø", "south": "cdefgñ", "east": "жзикл漢"}


def reference_phrase_count(text: bytes, sample: bytes) -> int:
    """Count phrases in a greedy parse of ``text``. Each is the longest prefix found in ``sample``, or else one byte."""
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.mark.parametrize(
    ("lane", "run_up"), [(LANE_BYTES, language.RUN_UP_BYTES), (8, 2)]
)
def test_automaton_parse_matches_naive_substring_search(monkeypatch, lane, run_up):
    monkeypatch.setattr(language, "LANE_BYTES", lane)
    monkeypatch.setattr(language, "RUN_UP_BYTES", run_up)
    sample = random_text(0, 700, "abé").encode()
    texts = [
        "",
        "z",
        *(random_text(seed, 7 * seed, "abéc") for seed in range(1, 30)),
        "a" * 5000,
        sample.decode(),
    ]
    [costs] = cross_entropies([SuffixAutomaton(sample)], pa.array(texts))
    expected = [reference_phrase_count(text.encode(), sample) for text in texts]
    assert costs / math.log(len(sample) + 2) == pytest.approx(expected)
    assert len(sample) > 5000 and expected[-1] == 1


def test_predictions_and_scores_match_reference_implementation(spark):
    samples = {
        lang: [random_text(n, 30 + 9 * len(lang), alphabet) for n in range(5)]
        for lang, alphabet in ALPHABETS.items()
    }
    texts = [
        *(random_text(n, 5 * n, "abcdefgøñ"[n % 4 :][:6]) for n in range(1, 40)),
        samples["east"][2],
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        joined_samples = {
            lang: language.SEPARATOR.join(map(str.encode, passages))
            for lang, passages in samples.items()
        }
        costs = (
            (
                reference_phrase_count(text.encode(), sample)
                * math.log(len(sample) + 2),
                lang,
            )
            for lang, sample in joined_samples.items()
        )
        (best_cost, best_lang), (second_best_cost, _), _ = sorted(costs)
        expected.append(
            (doc_id, best_lang, pytest.approx(1 - best_cost / second_best_cost))
        )
    assert collect_sorted(identify_languages(corpus(spark, texts), samples)) == expected


def test_samples_are_capped_and_predictions_use_full_text(spark):
    training_rows = [
        (n, random_text(n, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(30)
    ]
    ignored_rows = [
        (1, None, "void"),
        (2, "123", "void"),
        (3, "abc", None),
        *[training_rows[0]] * 50,
    ]
    samples = sample_languages(
        documents(spark, *training_rows, *ignored_rows, columns=SCHEMA),
        rows=20,
        passage_chars=100,
    )
    assert {
        lang: (len(set(passages)), max(map(len, passages)))
        for lang, passages in samples.items()
    } == dict.fromkeys(ALPHABETS, (20, 100))

    mostly_south_text = f"{random_text(1, 3000, ALPHABETS['north'])} {random_text(2, 40_000, ALPHABETS['south'])}"
    east_text = random_text(99, 5, ALPHABETS["east"]).upper()
    rows = [
        (None, east_text),
        (1, mostly_south_text),
        (2, None),
        (3, ""),
        (4, "12 🎁 !"),
        (5, east_text),
        (5, east_text),
    ]
    predictions = collect_sorted(identify_languages(documents(spark, *rows), samples))
    assert [lang for _, lang, _ in predictions] == [
        "east",
        "south",
        "und",
        "und",
        "und",
        "east",
        "east",
    ]
    assert all(
        0 < score < 1 or (lang, score) == ("und", 0) for _, lang, score in predictions
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        sample_languages(
            documents(spark, *training_rows, columns=SCHEMA), max_languages=2
        )


def test_handles_ties_single_language_and_empty_input(spark):
    docs_df = corpus(spark, ["abc"])
    assert collect_sorted(
        identify_languages(docs_df, {"b": ["abc"], "a": ["abc"]})
    ) == [(0, "a", 0)]
    assert collect_sorted(identify_languages(docs_df, {"only": ["xyz"]})) == [
        (0, "only", 1)
    ]
    assert collect_sorted(
        identify_languages(docs_df, sample_languages(documents(spark, columns=SCHEMA)))
    ) == [(0, "und", 0)]
    assert identify_languages(corpus(spark, []), {"a": ["abc"]}).isEmpty()


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_documents, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in sample_documents
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    predictions = collect_sorted(queries.language_id(spark, sample_dir))
    held_out_predictions = {
        doc_id: lang for doc_id, is_held_out, lang, _ in predictions if is_held_out
    }
    assert (
        len(predictions) == len(sample_documents)
        and held_out_predictions.keys() == true_labels.keys()
    )
    assert len(held_out_predictions.items() & true_labels.items()) >= 0.98 * len(
        true_labels
    )

    relabelled_rows = [
        row | {"lang": "wrong"} if row["doc_id"] in true_labels else row
        for row in sample_documents
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled_rows), tmp_path / "documents.parquet"
    )
    assert collect_sorted(queries.language_id(spark, str(tmp_path))) == predictions
