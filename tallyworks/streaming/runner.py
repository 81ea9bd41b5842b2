"""Helpers for reading input tables as file streams and running them with the ``availableNow`` trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.sources.changelog import ChangeLog
from tallyworks.sources.files import Location
from tallyworks.sources.merging import MergedTable, upsert_by
from tallyworks.sources.tables import input_path, read_table

FILES_PER_BATCH = 10_000
# By default, Spark ignores new files that are over a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"

Table = MergedTable | ChangeLog


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table's existing and new files, at most ``files_per_batch`` per micro-batch."""
    path = input_path(data_dir, table_name)
    schema = read_table(spark, data_dir, table_name).schema
    if Location(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = input_path(data_dir, f"{{{table_name}}}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


def process_available_files(
    stream_df: DataFrame, table: Table, on_batch: Callable[[DataFrame, int], None]
) -> DataFrame:
    """Run ``on_batch`` on each micro-batch of unprocessed files and return the updated table.

    The checkpoint is stored next to the table, so the next run resumes where this one stopped.
    """
    return _await_and_read(
        _build_stream_writer(stream_df, table).foreachBatch(on_batch).start(), table
    )


def upsert_running_totals(
    totals_df: DataFrame, table: MergedTable, keys: Sequence[str]
) -> DataFrame:
    """Like ``process_available_files``, but upsert the changed rows of a low-cardinality streaming aggregation."""
    writer = _build_stream_writer(totals_df, table).outputMode("update")
    return _await_and_read(
        writer.foreachBatch(
            lambda batch_df, _: table.merge(batch_df, upsert_by(*keys))
        ).start(),
        table,
    )


def _build_stream_writer(stream_df: DataFrame, table: Table) -> DataStreamWriter:
    checkpoint_dir = f"{table.output_dir}/{table.name}.progress"
    return stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", checkpoint_dir
    )


def _await_and_read(query: StreamingQuery, table: Table) -> DataFrame:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
