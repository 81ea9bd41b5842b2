"""Cluster runtime helpers for shared scratch storage, checkpointing and parallelism."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyworks-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/tallyworks-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a reused DataFrame so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently. See ``materialize``."""
    spark = dfs[0].sparkSession
    get_shared_dir(spark)
    return run_concurrently(spark, *(df.checkpoint for df in dfs))


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Materialise an aggregate before joining it on a potentially skewed key.

    Adaptive query execution (AQE) splits skewed partitions only if both join sides read directly from a
    shuffle. An aggregation on the join key between the shuffle and the join would prevent that.
    """
    return materialize(aggregated_df)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a CPU-intensive stage.

    AQE coalesces partitions by size in bytes and would run the stage in only a few tasks, but it
    respects an explicit partition count.
    """
    return df.repartition(get_compute_partition_count(df.sparkSession), *keys)


def get_compute_partition_count(spark: SparkSession) -> int:
    """Return the partition count for ``repartition_for_compute``, allowing for dynamic allocation on a cluster."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local_mode(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same config except the shuffle partition count, leaving other jobs unaffected."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        SHUFFLE_PARTITIONS_KEY: num_partitions,
    }.items():
        if session.conf.isModifiable(key) or session.conf.get(key, None) is None:
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
