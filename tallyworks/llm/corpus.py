"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from tallyworks.runtime import SHUFFLE_PARTITIONS_KEY, get_shared_dir
from tallyworks.sources.tables import input_path

# Matches a word delimited by ASCII whitespace, preserving case and punctuation.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BROADCAST_IDS = 1_000_000
TASK_BYTES = 128 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id, for operators that order or reference documents."""
    return select_texts(documents).where(col("doc_id").isNotNull())


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def staged(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the scratch directory (see ``get_scratch_dir``) and read it back.

    Like a checkpoint, it survives executor loss. Unlike a checkpoint, it is compressed, supports column
    pruning, and has size statistics that Spark checks before planning a broadcast.
    """
    spark = df.sparkSession
    path = f"{get_scratch_dir(spark)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory for all of this application's intermediate tables. It can be deleted once the application ends."""
    return f"{get_shared_dir(spark)}/scratch-{spark.sparkContext.applicationId}"


def task_count(spark: SparkSession, size: int = 0) -> int:
    """Return the number of tasks for heavy work on ``size`` bytes: enough to use all cores and keep each task short."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
        size // TASK_BYTES,
    )


def row_key(*columns: str | Column) -> Column:
    """Hash the columns that a row's result depends on, to distinguish different rows with the same ``doc_id``."""
    return xxhash64(*(xxhash64(column) for column in columns)).alias("row_key")


def prefilter_documents(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Filter out, at scan time, the documents that a later join with the materialised ``lookup_df`` would drop.

    If ``lookup_df`` is too large to broadcast, return all documents and leave the filtering to the join.
    """
    if lookup_df.count() > BROADCAST_IDS:
        return documents
    return documents.join(broadcast(lookup_df.select("doc_id")), "doc_id", "semi")
