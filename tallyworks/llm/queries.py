"""Queries that run the corpus operators with production settings, given a Spark session and a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    inline_outer,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from tallyworks.llm.capture_index import write_capture_index
from tallyworks.llm.contamination import find_contamination
from tallyworks.llm.corpus import read_input
from tallyworks.llm.hard_negatives import mine_hard_negatives
from tallyworks.llm.language import identify_languages, sample_languages
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.lines import drop_repeated_lines
from tallyworks.llm.mixing import calibrate_mix
from tallyworks.llm.near_duplicates import cluster_near_duplicates
from tallyworks.llm.periodic_runs import find_periodic_runs
from tallyworks.llm.quality import evaluate_quality
from tallyworks.llm.repeats import remove_repeats
from tallyworks.llm.token_files import read_token_files, write_token_files
from tallyworks.llm.tokenizing import count_tokens, tokenizer_path
from tallyworks.llm.warc import read_archives, read_crawl, write_archives
from tallyworks.runtime import resolve_output_dir

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
ANCHOR_INTERVAL = 50


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the cutoffs certified for its language."""
    evaluated = evaluate_quality(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "severity", "tolerance"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match, with its coverage and span. Documents with no match still get one row."""
    scanned = scan_licenses(read_input(spark, data_dir, "documents"))
    matches = scanned.select(
        "doc_id", size("matches").alias("n_matches"), inline_outer("matches")
    )
    return matches.withColumnsRenamed({"start": "span_start", "end": "span_end"})


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a hash of the remaining text."""
    return remove_repeats(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and summarize each document from the written output."""
    return export_tokens(read_input(spark, data_dir, "documents"), output_dir)


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the ``tokens`` directory, then read it back to return each document's offset, length and checksum."""
    spark = documents.sparkSession
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(
        documents,
        tokens_dir,
        tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, tokens_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_input(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a hash of the matched item ids."""
    contamination = find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training to measure accuracy."""
    documents = read_input(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents, sample_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def warc_capture_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    crawled_at: datetime | None = None,
) -> DataFrame:
    """Write the pages as one WARC crawl, timestamped now by default, and return all records in index order."""
    warc_dir = f"{resolve_output_dir(spark, output_dir)}/warc"
    write_archives(
        read_input(spark, data_dir, "pages"), warc_dir, crawled_at or datetime.now(UTC)
    )
    index = write_capture_index(
        read_archives(spark, warc_dir, payloads=False), warc_dir
    )
    metadata_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(*metadata_cols, "url_key", "capture_no", "position")


def crawl_index(
    spark: SparkSession, crawl_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the archives under ``crawl_dir``, from any crawler, and return all captures in index order."""
    captures = read_crawl(spark, crawl_dir, payloads=False)
    return write_capture_index(
        captures, f"{resolve_output_dir(spark, output_dir)}/crawl"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability, calibrated to the target mix, and whether it is sampled."""
    return calibrate_mix(read_input(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the representative kept for each cluster."""
    clusters = cluster_near_duplicates(read_input(spark, data_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's boilerplate lines dropped in favor of a newer document, and hash the remaining text."""
    cleaned = drop_repeated_lines(read_input(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic word runs: count, longest run, and hashes of the runs and collapsed text."""
    return describe_runs(read_input(spark, data_dir, "documents"))


def describe_runs(documents: DataFrame) -> DataFrame:
    """Compute ``periodic_runs`` for a DataFrame. Ties for longest go to the earliest start, then the shortest period."""
    sortable_runs = transform(
        "runs", lambda run: struct(-run.length, run.start, run.period, run.alias("run"))
    )
    serialized_runs = transform(
        "runs",
        lambda run: concat(
            concat_ws(",", run.start, run.length, run.period), lit("\n")
        ),
    )
    with_runs = find_periodic_runs(documents).withColumn(
        "longest", array_min(sortable_runs)["run"]
    )
    return with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "longest.*",
        expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (anchor, positive, hard negative) triples, using every fiftieth id in ``embeddings`` as an anchor."""
    return training_triples(read_input(spark, data_dir, "embeddings"))


def training_triples(
    embeddings: DataFrame, anchor_interval: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Compute ``hard_negatives`` for a DataFrame of embeddings."""
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_interval == 0)
