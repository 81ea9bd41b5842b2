"""Build packed training tokens from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. All stages except the last return input rows with every
column unchanged, regardless of column names. Texts are never truncated, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyworks import build_session
from tallyworks.llm.contamination import decontaminate
from tallyworks.llm.corpus import read_input
from tallyworks.llm.mixing import sample_mix
from tallyworks.llm.near_duplicates import drop_near_duplicates
from tallyworks.llm.quality import filter_by_quality
from tallyworks.llm.queries import export_tokens
from tallyworks.runtime import resolve_output_dir
from tallyworks.sources.files import Location


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return filter_by_quality(docs, read_input(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each group of exact and near duplicates. Drop rows with a null ID."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts have no words and are kept. Duplicate rows are each evaluated and get the same result.
    """
    return decontaminate(docs, read_input(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions, treating null as its own category.

    Topics are learned unless the input has a ``topic`` column. Null and empty texts are dropped, and
    duplicate rows get the same sampling decision.
    """
    return sample_mix(docs)


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and read back each document's position, length and checksum.

    A null or empty text is stored as a single end token. Duplicate rows are kept; rows with a null ID are dropped.
    """
    return export_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("packed_tokens", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes to ``output_dir/STAGE/attempt-N/rows``. The final stage also writes its token files to
    a sibling ``tokens`` directory. Existing output is never overwritten. An interrupted run resumes after
    the last completed stage, so new input requires a new output directory.
    """
    output_root = Location(spark, resolve_output_dir(spark, output_dir))
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        num_attempts = len((output_root / name).names())
        attempt_dir = output_root / name / f"attempt-{num_attempts}"
        if not (attempt_dir / "rows" / "_SUCCESS").exists():
            attempt_dir = output_root / name / f"attempt-{num_attempts + 1}"
            options = {"output_dir": attempt_dir.path} if stage is pack_tokens else {}
            stage(spark, docs, sf_dir, **options).write.parquet(
                (attempt_dir / "rows").path
            )
        docs = spark.read.parquet((attempt_dir / "rows").path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where the stages store their results")
    given = parser.parse_args()
    run(build_session(), given.data_dir, given.output_dir).selectExpr(
        "count(*)", "sum(n_tokens)"
    ).show()
