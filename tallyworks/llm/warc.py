"""Write web pages to WARC 1.1 archives (ISO 28500) with payload deduplication, and read them back.

An output directory contains ``pages-*.warc.gz`` files, with one gzip member per record, and a
``manifest`` Parquet table that lists them and is committed last. Use ``read_crawl`` for third-party
archives, which have no manifest.
"""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.corpus import staged
from tallyworks.llm.tasks import new_file, open_file
from tallyworks.sources.files import Location

ARCHIVE_BYTES = 1 << 30
BATCH_BYTES = 8 << 20
BATCH_PAGES = 256
READ_BYTES = 16 << 10
GZIP_WBITS = 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Record types that represent a URL fetch. Other types describe the crawl or its requests.
CAPTURE_TYPES = ("response", "resource", "revisit")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, file string, offset long, length long, payload binary"
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: Column | datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: all rows with the smallest ID
    are written as responses and the rest as revisits. ``captured_at`` is the UTC timestamp of the crawl
    or of each page; null defaults to the Unix epoch. Null HTML becomes an empty payload, a missing URL
    becomes ``urn:page:ID``, and whitespace and non-ASCII characters in URLs are percent-encoded. Rows with
    a null ID cannot be referenced and are dropped. Pages are never split across files, empty input produces
    an empty manifest, and the write fails if ``output_dir`` already has a manifest. Extra columns are
    ignored regardless of their names.
    """
    spark = pages_df.sparkSession
    uri = Location(pages_df.sparkSession, output_dir).uri()
    timestamp_col = (
        lit(captured_at.isoformat())
        if isinstance(captured_at, datetime)
        else captured_at
    )
    timestamp_str = coalesce(
        timestamp_col.cast("timestamp_ntz").cast("string"), lit("1970-01-01 00:00:00")
    )
    normalized_df = pages_df.select(
        col("page_id").cast("long"),
        coalesce(nullif("url", lit("")), format_string("urn:page:%s", "page_id")).alias(
            "url"
        ),
        format_string(
            "%sT%sZ", timestamp_str.substr(1, 10), timestamp_str.substr(12, 8)
        ).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, since SHA-1 collisions can be crafted.
    normalized_df = normalized_df.dropna(subset=["page_id"]).withColumn(
        "content", unhex(sha2("payload", 256))
    )
    revisits_df = _find_revisits(
        normalized_df.where(F.length("payload") >= min_revisit_bytes)
    )
    records_df = normalized_df.join(revisits_df, ["page_id", "content"], "left").drop(
        "content"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, BATCH_PAGES)
            for batch in batches
            for start in range(0, len(batch), BATCH_PAGES)
        )
        page_iter = (page for chunk in chunks for page in chunk.to_pylist())
        # A retried task may receive rows in a different order, so file names are unique per attempt.
        attempt_id = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}"
        for file_index, first_page in zip(count(), page_iter):
            entry = {
                "file": f"pages-{attempt_id}-{file_index:04d}.warc.gz",
                "n_records": 0,
                "n_bytes": 0,
            }
            with new_file(f"{uri}/{entry['file']}") as stream:
                for page in chain([first_page], page_iter):
                    entry["n_bytes"] += stream.write(
                        zlib.compress(format_record(**page), wbits=GZIP_WBITS)
                    )
                    entry["n_records"] += 1
                    if entry["n_bytes"] >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pylist([entry])

    records_df.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read all records from the archives in the manifest, with their ``file``, ``offset`` and ``length``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisits, whose
    ``payload`` is null. All digests are verified, so a corrupt or truncated archive raises an error.
    Each archive is streamed by a single task.
    """
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    file_uri = concat(lit(f"{Location(spark, input_dir).uri()}/"), "file")
    return _read_files(manifest_df.select("file", file_uri.alias("address")), payloads)


def read_crawl(spark: SparkSession, input_dir: str, payloads: bool = True) -> DataFrame:
    """Recursively read ``*.warc.gz`` files from any crawler, using the same schema as ``read_archives``.

    Returns WARC 1.0 and 1.1 response, resource and revisit records, with the full URI in ``file``.
    ``page_id`` and ``refers_to`` are null unless this library wrote the record. A revisit's size and digest
    are null unless its headers declare them. Timestamps are truncated to seconds. Payloads keep their
    transfer encoding and compression. Files without one gzip member per record raise an error.
    """
    files_df = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    file_uri = col("_metadata.file_path")
    return _read_files(
        files_df.select(file_uri.alias("file"), file_uri.alias("address")), payloads
    )


def format_record(
    page_id: int, url: str, date: str, payload: bytes, original: dict | None
) -> bytes:
    """Serialize a response record, or a revisit (HTTP headers without the payload) if ``original`` is given."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers if original else http_headers + payload
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_compute_digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(**original),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in warc_headers.items()
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def parse_record(record: bytes) -> dict | None:
    """Parse a capture record into a row, or return None for other record types."""
    warc_headers, body = _split_headers(record)
    content_length = int(warc_headers["content-length"])
    if len(body) < content_length or body[content_length:].strip():
        raise ValueError(
            f"The record {warc_headers['warc-record-id']} does not fill exactly one gzip member"
        )
    if warc_headers["warc-type"] not in CAPTURE_TYPES:
        return None
    block = body[:content_length]
    is_revisit = warc_headers["warc-type"] == "revisit"
    http_headers, payload = (
        _split_headers(block)
        if warc_headers.get("content-type", "").startswith("application/http")
        else ({}, block)
    )
    # A chunked payload may have been hashed before or after decoding, so only its block digest is verified.
    declared_digest = warc_headers.get("warc-payload-digest", "")
    is_payload_valid = (
        is_revisit
        or "transfer-encoding" in http_headers
        or _digest_matches(declared_digest, payload)
    )
    if not (
        is_payload_valid
        and _digest_matches(warc_headers.get("warc-block-digest", ""), block)
    ):
        raise ValueError(
            f"The record {warc_headers['warc-record-id']} does not match its digest"
        )
    url = warc_headers["warc-target-uri"]
    return {
        "page_id": _parse_int64(warc_headers.get("page-id")),
        "url": (
            url.removeprefix("<").removesuffix(">")
            if record.startswith(b"WARC/1.0")
            else url
        ),
        "captured_at": re.sub(r"\.\d+", "", warc_headers["warc-date"]),
        "record_type": warc_headers["warc-type"],
        "refers_to": _parse_int64(warc_headers.get("refers-to-page-id")),
        "payload_bytes": (
            _parse_int64(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": (
            (declared_digest.removeprefix("sha1:") or None)
            if is_revisit
            else _compute_digest(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(READ_BYTES)):
                raise ValueError(f"The archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _find_revisits(pages_df: DataFrame) -> DataFrame:
    """Map each duplicate (``page_id``, ``content``) to its ``original`` without shuffling payloads."""
    captures_df = staged(
        pages_df.select("content", struct("page_id", "url", "date").alias("capture"))
    )
    originals_df = captures_df.groupBy("content").agg(
        F.min("capture").alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = captures_df.join(
        staged(originals_df.where("copies > 1")), "content"
    ).where("capture.page_id > original.page_id")
    return staged(
        duplicates_df.select("capture.page_id", "content", "original").distinct()
    )


def _read_files(files_df: DataFrame, payloads: bool) -> DataFrame:
    """Read the capture records of each ``file``, streaming it from its ``address`` in a single task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for entry in batch.to_pylist()
            for row in _iter_captures(**entry)
        ):
            rows.append(row if payloads else row | {"payload": None})
            buffered_bytes += len(rows[-1]["payload"] or b"") + len(row["url"]) + 500
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    records_df = files_df.repartition(max(files_df.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )
    return records_df if payloads else records_df.drop("payload")


def _iter_captures(file: str, address: str) -> Iterator[dict]:
    with open_file(address) as stream:
        for offset, length, record in iter_gzip_members(
            pa.BufferedInputStream(stream, BATCH_BYTES)
        ):
            if row := parse_record(record):
                yield row | {"file": file, "offset": offset, "length": length}


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers and body. Servers may use bare LF line endings and any encoding."""
    header_bytes, *body_parts = re.split(rb"\n\r?\n", message, maxsplit=1)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, b"".join(
        body_parts
    )


def _parse_int64(value: str | None) -> int | None:
    number = int(value) if re.fullmatch("-?[0-9]{1,19}", value or "") else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _digest_matches(declared_digest: str, content: bytes) -> bool:
    """Verify content against a base32 or hex digest like ``sha1:VALUE``. Missing or unknown algorithms pass."""
    algorithm, _, expected = declared_digest.partition(":")
    if algorithm.lower() not in DIGEST_ALGORITHMS:
        return True
    actual = hashlib.new(algorithm.lower(), content).digest()
    return expected.upper().rstrip("=") in (
        base64.b32encode(actual).decode().rstrip("="),
        actual.hex().upper(),
    )


def _compute_digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(page_id: int, url: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {url}').urn}>"


def _escape_url(url: str) -> str:
    return quote(url, safe=string.punctuation)
