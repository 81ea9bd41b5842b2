from collections import Counter

import pytest
from pyspark.sql.functions import crc32

import corpus_pipeline
from tallyworks.llm.token_files import read_token_files
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text
from tests.support import Stopped, list_data_files, frame, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string"
# Synthetic benchmark item.
BENCHMARK_ITEM = random_text(1000, 30)
CLEAN_DOCS = [
    (n, random_text(n, 100), "en" if n % 4 else None, f"s{n % 3}" if n % 5 else None)
    for n in range(200)
]
LONG_DOC = (200, random_text(200, 30_000), "en", "s0")
LOW_QUALITY_DOCS = [
    (300, random_text(300, 100).upper(), "en", "s0"),
    *((301 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (400, CLEAN_DOCS[2][1], "de", "s1"),
    (401, f"{LONG_DOC[1]} more", "en", "s0"),
]
DUPLICATE_DOCS += [(None, CLEAN_DOCS[3][1], "en", "")]
CONTAMINATED_DOC = (500, f"{random_text(500, 100)} {BENCHMARK_ITEM}", "en", "s0")


def write_inputs(spark, input_dir, rows) -> str:
    documents(spark, *rows, columns=SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    labels = [*((row[0], 1) for row in CLEAN_DOCS), (300, 0)]
    frame(spark, "doc_id long, quality int", *labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    frame(spark, "item_id long, text string", (1, BENCHMARK_ITEM)).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    input_dir = write_inputs(
        spark,
        tmp_path / "in",
        [*CLEAN_DOCS, LONG_DOC, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, CONTAMINATED_DOC],
    )
    output_dir = tmp_path / "out"

    def interrupt(*args):
        raise Stopped

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr("tallyworks.llm.queries.read_token_files", interrupt)
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    files_before_resume = list_data_files(output_dir / "source_mix")
    result_df = corpus_pipeline.run(spark, input_dir, str(output_dir))
    assert list_data_files(output_dir / "source_mix") == files_before_resume

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}/attempt-1/rows")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == spark.read.parquet(f"{input_dir}/documents.parquet").schema
        for df in stage_dfs
    )
    filtered, deduplicated, decontaminated, sampled = (
        Counter(row[:4] for row in collect_sorted(df)) for df in stage_dfs
    )
    assert filtered == Counter(
        [*CLEAN_DOCS, LONG_DOC, *DUPLICATE_DOCS, CONTAMINATED_DOC]
    )
    assert deduplicated == Counter([*CLEAN_DOCS, LONG_DOC, CONTAMINATED_DOC])
    assert decontaminated == Counter([*CLEAN_DOCS, LONG_DOC])
    assert Counter() < sampled < decontaminated
    assert collect_sorted(result_df, "doc_id") == collect_sorted(
        stage_dfs[-1], "doc_id"
    )
    stored_tokens_df = read_token_files(
        spark, f"{output_dir}/packed_tokens/attempt-2/tokens"
    )
    assert collect_sorted(
        stored_tokens_df.withColumn("ids", crc32("ids"))
    ) == collect_sorted(result_df)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).isEmpty()
