import logging
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.llm import mixing, queries, raking
from tallyworks.llm.mixing import calibrate_mix, sample_mix
from tallyworks.llm.raking import rake
from tests.llm.samples import documents, random_text
from tests.support import get_executed_plan, frame, collect_sorted

SCHEMA = "doc_id long, text string, source string, lang string"
CELLS_SCHEMA = "source string, lang string, topic string, tokens long"
WEIGHTS = {
    "source": {"0": 5, "1": 3, "2": 2},
    "lang": {"0": 1, "1": 1},
    "topic": {"0": 0.7, "1": 0.3},
}


@pytest.mark.parametrize("cells_per_task", [100, 1])
def test_raking_matches_reference_iterative_proportional_fit(
    spark, monkeypatch, cells_per_task
):
    monkeypatch.setattr(raking, "CELLS_PER_TASK", cells_per_task)
    tokens = np.random.default_rng(0).integers(100, 1000, (3, 2, 2))
    fitted = tokens.astype(float)
    for axis, weights in list(enumerate(WEIGHTS.values())) * 100:
        shares = np.expand_dims(
            np.divide(list(weights.values()), sum(weights.values())), (1, 2)
        ).swapaxes(0, axis)
        fitted *= (
            0.1
            * tokens.sum()
            * shares
            / fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        )
    cells_df = frame(
        spark,
        CELLS_SCHEMA,
        *(
            (*map(str, cell), int(tokens[cell]))
            for cell in product(*map(range, tokens.shape))
        ),
    )
    assert [
        row[-1] for row in collect_sorted(rake(cells_df, WEIGHTS, 0.1))
    ] == pytest.approx((fitted / tokens).ravel(), rel=1e-3)


@pytest.mark.parametrize(
    ("keep_share", "by_source", "by_lang"),
    [
        (0.6, [5600, 400], [5300, 700]),
        (0.072, [360, 360], [360, 360]),
        (1, [9600, 400], [9300, 700]),
    ],
)
def test_raking_compensates_for_small_categories_and_saturated_cells(
    spark, keep_share, by_source, by_lang
):
    cells_df = frame(
        spark,
        CELLS_SCHEMA,
        ("0", "0", "0", 9000),
        ("0", "1", "0", 600),
        ("1", "0", "0", 300),
        ("1", "1", "0", 100),
    )
    raked_pdf = (
        rake(cells_df, {"source": 0, "lang": 0}, keep_share)
        .toPandas()
        .eval("drawn = tokens * probability")
    )
    assert raked_pdf.probability.max() == 1
    for dimension, expected in {"source": by_source, "lang": by_lang}.items():
        assert raked_pdf.groupby(dimension).drawn.sum().tolist() == pytest.approx(
            expected, rel=1e-3
        )


@pytest.mark.parametrize("cells_per_task", [100, 1])
def test_token_shortfall_is_logged_and_redistributed(
    spark, monkeypatch, caplog, cells_per_task
):
    monkeypatch.setattr(raking, "CELLS_PER_TASK", cells_per_task)
    cells_df = frame(
        spark,
        "source string, tokens long",
        ("a", 100),
        ("b", 1100),
        ("c", 4000),
        ("d", 4800),
    )
    with caplog.at_level(logging.WARNING):
        raked_df = rake(cells_df, {"source": {"a": 1, "b": 1, "c": 2, "d": 1}}, 0.5)
    assert [
        tokens * probability for _, tokens, probability in collect_sorted(raked_df)
    ] == pytest.approx([100, 1100, 7600 / 3, 3800 / 3])
    assert (
        "taken whole: 1, short by 900 tokens, 'a' most" in caplog.text
        and "cannot meet" not in caplog.text
    )


@pytest.mark.parametrize("scale", [1, 1000])
@pytest.mark.parametrize("stray", [(None, "l0"), ("s0", None), ("new", "new")])
def test_single_document_category_does_not_change_sample_fraction(spark, stray, scale):
    rows = [(n, "text", f"s{n % 20}", f"l{n % 3}", 1000 * scale) for n in range(4000)]
    docs_df = frame(spark, f"{SCHEMA}, size long", *rows, (-1, "text", *stray, 60))
    calibrated_pdf = (
        calibrate_mix(docs_df, tokens=col("size")).toPandas().set_index("doc_id")
    )
    assert calibrated_pdf.probability[-1] == pytest.approx(1, abs=1e-3)
    assert np.average(
        calibrated_pdf.probability, weights=calibrated_pdf.n_tokens
    ) == pytest.approx(mixing.SAMPLE_FRACTION, rel=1e-3)
    assert np.average(
        calibrated_pdf.sampled, weights=calibrated_pdf.n_tokens
    ) == pytest.approx(mixing.SAMPLE_FRACTION, abs=0.025)


def test_conflicting_targets_log_warning(spark, caplog):
    cells_df = frame(spark, CELLS_SCHEMA, ("0", "0", "0", 500), ("1", "1", "0", 500))
    with caplog.at_level(logging.WARNING):
        raked_df = rake(cells_df, {"source": {"0": 3, "1": 1}, "lang": 0}, 0.2)
    assert [
        probability for (probability,) in collect_sorted(raked_df, "probability")
    ] == pytest.approx([0.2, 0.2])
    assert "cannot meet all targets" in caplog.text


def test_sample_meets_targets_regardless_of_partitioning(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', 1 + id % 7) AS text",
        "string(least(id % 5, 2)) AS source",
        "string(int(id % 11 < 3 OR id % 25 = 0)) AS lang",
        "string(id % 2) AS subject",
    )
    samples = [
        sample_mix(df, WEIGHTS, 0.3, topic=col("subject"))
        .toPandas()
        .sort_values("doc_id")
        for df in (docs_df, docs_df.repartition(7))
    ]
    assert (
        samples[0].doc_id.tolist() == samples[1].doc_id.tolist()
        and samples[0].doc_id.is_unique
    )
    tokens = samples[0].text.str.count("word")
    for dimension, shares in {
        "source": [0.5, 0.3, 0.2],
        "lang": [0.5, 0.5],
        "subject": [0.7, 0.3],
    }.items():
        assert (
            tokens.groupby(samples[0][dimension]).sum() / tokens.sum()
        ).tolist() == pytest.approx(shares, abs=0.015)


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    rows = [
        (None, "a b", None, None),
        (1, random_text(1, 50_000), None, None),
        (2, None, None, "en"),
        (3, "", None, None),
    ]
    rows += [(4, "a", "unlisted", None), (5, "a", None, None), (5, "a", None, None)]
    docs_df = documents(spark, *rows, columns=SCHEMA)
    targets = {"source": {None: 1, "absent": 1}, "lang": 1, "topic": 1}
    calibrated_rows = collect_sorted(
        calibrate_mix(docs_df, targets, 0.5),
        "doc_id",
        "n_tokens",
        "probability",
        "sampled",
    )
    assert [row[1:3] for row in calibrated_rows] == [
        (2, 0.5),
        (50_000, 0.5),
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 0.5),
        (1, 0.5),
    ]
    assert calibrated_rows[-1] == calibrated_rows[-2]
    sampled_df = sample_mix(docs_df, targets, 0.5)
    assert sampled_df.columns == docs_df.columns and collect_sorted(
        sampled_df, "doc_id"
    ) == [row[:1] for row in calibrated_rows if row[-1]]
    assert "hashpartitioning" not in get_executed_plan(sampled_df)
    assert sample_mix(docs_df.limit(0)).isEmpty()


def test_small_sample_fraction_meets_targets_and_warns_if_not_converged(
    spark, monkeypatch, caplog
):
    tokens_by_cell = {
        ("0", "0"): 9000,
        ("0", "1"): 300,
        ("1", "0"): 200,
        ("1", "1"): 9000,
    }
    cells_df = frame(
        spark,
        CELLS_SCHEMA,
        *((*cell, "0", tokens) for cell, tokens in tokens_by_cell.items()),
    )
    targets = {"source": {"0": 3, "1": 2}, "lang": {"0": 11, "1": 9}}
    with caplog.at_level(logging.WARNING):
        raked_pdf = (
            rake(cells_df, targets, 1e-5)
            .toPandas()
            .eval("share = tokens * probability / 0.185")
        )
    assert (
        raked_pdf.groupby("source").share.sum().tolist()
        == pytest.approx([0.6, 0.4], rel=2e-4)
        and not caplog.text
    )
    assert raked_pdf.groupby("lang").share.sum().tolist() == pytest.approx(
        [0.55, 0.45], rel=2e-4
    )
    monkeypatch.setattr(raking, "SWEEPS_PER_JOB", (2, 2))
    monkeypatch.setattr(raking, "MAX_JOBS", 2)
    with caplog.at_level(logging.WARNING):
        rake(cells_df, targets, 1e-5)
    assert "has not converged" in caplog.text and "cannot meet" not in caplog.text


def test_uses_existing_topic_column_and_rejects_weights_matching_no_topic(spark):
    rows = [
        (n, "two words", ["sport", "sport", "sport", "science", "gossip"][n % 5])
        for n in range(100)
    ]
    docs_df = frame(spark, "doc_id long, text string, topic string", *rows)
    calibrated_df = calibrate_mix(docs_df, {"topic": {"sport": 1, "science": 1}}, 0.25)
    assert dict(collect_sorted(calibrated_df, "topic", "probability")) == pytest.approx(
        {"sport": 1 / 6, "science": 0.5, "gossip": 0}
    )
    with pytest.raises(ValueError, match="weights of topic"):
        calibrate_mix(docs_df, {"topic": {"cooking": 1}})


def test_learns_synthetic_topics_per_language_without_python_udfs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(2400):
        lang, subject = doc_id % 2, doc_id % 3
        common_words = random_text(lang, 400).split()
        topic_words = random_text(10 + 3 * lang + subject, 80).split()
        rows.append(
            (
                doc_id,
                " ".join(
                    rng.choices(common_words, k=70) + rng.choices(topic_words, k=30)
                ),
                "web",
                str(lang),
            )
        )
    docs_df = frame(spark, SCHEMA, *rows, (-1, None, "web", None), (-2, "", "web", "0"))
    calibrated_pdf = calibrate_mix(docs_df).toPandas()
    topics_pdf = calibrated_pdf.query("doc_id >= 0").eval("subject = doc_id % 3")
    majority_counts = (
        topics_pdf.value_counts(["lang", "topic", "subject"])
        .groupby(["lang", "topic"])
        .max()
    )
    assert majority_counts.sum() >= 0.99 * len(rows)

    sampled_df = sample_mix(docs_df.repartition(5))
    assert [doc_id for (doc_id,) in collect_sorted(sampled_df, "doc_id")] == sorted(
        calibrated_pdf.query("sampled").doc_id
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sampled_df))


def test_source_mix_query_calibrates_sample_corpus_to_smoothed_shares(
    spark, sample_dir, sample_documents
):
    calibrated_pdf = (
        queries.source_mix(spark, sample_dir)
        .toPandas()
        .eval("expected = n_tokens * probability")
    )
    assert len(calibrated_pdf) == len(sample_documents)
    for dimension, exponent in mixing.DEFAULT_TARGETS.items():
        totals = calibrated_pdf.groupby(dimension)[["n_tokens", "expected"]].sum()
        calibrated_shares, target_shares = (
            (tokens / tokens.sum()).tolist()
            for tokens in (totals.expected, totals.n_tokens**exponent)
        )
        assert calibrated_shares == pytest.approx(target_shares, rel=1e-3)
