"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

_NAMING_LOCK = threading.Lock()


class Location:
    """A file or directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._target = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as returned by ``uri`` or Spark's file listings."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._target).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._target)

    def is_file(self) -> bool:
        return self._system.isFile(self._target)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [
                entry.getPath().getName()
                for entry in self._system.listStatus(self._target)
            ]
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._target).getLength()

    def parquet_columns(self) -> list[str]:
        """Read the top-level column names from a Parquet file's footer without starting a Spark job."""
        reader = self.spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        schema = (
            reader.readFooter(self._system.getConf(), self._target)
            .getFileMetaData()
            .getSchema()
        )
        return re.findall(r"^  \w+ \S+ (\w+)", schema.toString(), re.MULTILINE)

    def touch(self) -> None:
        self._system.createNewFile(self._target)

    def create(self, text: str) -> bool:
        """Atomically create a small file if it does not exist, and return whether it was created.

        Cross-process safety depends on the file system's rename semantics: on HDFS, only one writer succeeds.
        """
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_file._target, False)) as stream:
            stream.write(bytearray(text.encode()))
        with _NAMING_LOCK:
            if not self.exists() and self._system.rename(
                temp_file._target, self._target
            ):
                return True
        self._system.delete(temp_file._target, False)
        if not self.exists():
            raise OSError(f"Could not create {self.path}")
        return False

    def text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        with closing(self._system.open(self._target)) as stream:
            return bytes(stream.readAllBytes()).decode()


@contextmanager
def scratch_folder(parent: Location, prefix: str) -> Iterator[Location]:
    """Yield a unique temporary directory location, which is deleted on success and kept on failure."""
    temp_dir = parent / f"{prefix}{uuid.uuid4().hex}"
    yield temp_dir
    temp_dir._system.delete(temp_dir._target, True)
