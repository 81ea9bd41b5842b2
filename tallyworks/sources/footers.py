"""Detect missing columns in Parquet files by reading every file's footer."""

import sys
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tallyworks.runtime import run_concurrently
from tallyworks.sources.files import Location

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many files, reading footers on the driver is faster than starting a Spark job.
MAX_DRIVER_FILES = 32
FILES_PER_TASK = 500
READER_THREADS = 8


def find_missing_columns(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return the columns missing from both the schema and the partition path of at least one file.

    Large file lists are distributed across tasks, which return only names. Files that PyArrow cannot open on
    an executor (e.g. on a Hadoop-only file system) are read through the Spark session instead.
    """

    def check_on_driver(uris: Sequence[str]) -> set[str]:
        return _find_missing_in_files(
            uris, columns, lambda uri: Location.of_uri(spark, uri).parquet_columns()
        )

    def check_on_executor(uris: Iterable[str]) -> list[tuple[set[str], list[str]]]:
        missing, failed_files = set(), []
        for file in uris:
            try:
                missing |= _find_missing_in_files([file], columns, _read_column_names)
            except (OSError, pa.ArrowException):
                failed_files.append(file)
        return [(missing, failed_files)]

    if len(files) <= MAX_DRIVER_FILES:
        results = [check_on_driver(files)]
    else:
        num_tasks = 1 + len(files) // FILES_PER_TASK
        results, failed_files = map(
            list,
            zip(
                *spark.sparkContext.parallelize(files, num_tasks)
                .mapPartitions(check_on_executor)
                .collect()
            ),
        )
        if retry_files := list(chain.from_iterable(failed_files)):
            chunks = (
                retry_files[offset::READER_THREADS] for offset in range(READER_THREADS)
            )
            results += run_concurrently(
                spark, *(partial(check_on_driver, chunk) for chunk in chunks)
            )
    missing = set().union(*results)
    return [column for column in columns if column in missing]


def _find_missing_in_files(
    files: Iterable[str],
    columns: Sequence[str],
    read_columns: Callable[[str], list[str]],
) -> set[str]:
    missing = set()
    for file in files:
        file_columns = {column.lower() for column in read_columns(file)}
        missing.update(
            column
            for column in columns
            if column not in file_columns and f"/{column}=" not in file
        )
    return missing


def _read_column_names(uri: str) -> list[str]:
    # Spark leaves non-ASCII characters in URIs unescaped, which PyArrow rejects.
    scheme, _, rest = quote(uri, safe="%/:@").partition(":")
    filesystem, path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return pq.read_schema(path, filesystem=filesystem).names
