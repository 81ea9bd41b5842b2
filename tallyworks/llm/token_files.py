"""Store a corpus as random-access files of token ids, in ascending ``doc_id`` order.

A folder contains ``tokens-*.pfor`` files and the Parquet table ``manifest``, which lists them in order
and is committed last. All numbers in a file are little-endian. The file layout is:

- the documents' token ids, as patched frame-of-reference blocks (see ``pfor``);
- the block index: the word offset of each block, followed by the end offset of the last (64 bits each);
- all document ids, followed by all document token counts (64 bits each);
- the footer: the block and document counts (64 bits each), and eight magic bytes.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.llm.corpus import select_texts_with_id, task_count, total_bytes
from tallyworks.llm.pfor import BLOCK, WIDTH_PERCENTILE, pack_blocks, unpack_blocks
from tallyworks.llm.tasks import new_file, lengths_to_offsets, open_file, slices_by_size
from tallyworks.llm.tokenizing import BATCH_BYTES, Encoder, broadcast_encoder
from tallyworks.operators.ordering import with_running_totals
from tallyworks.sources.files import Location

MAGIC_BYTES = b"TOKPFOR1"
FOOTER_FORMAT = "<qq8s"
MANIFEST_SCHEMA = "file string, part int, number int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
TOKENS_PER_FILE = 1 << 27
TOKENS_PER_READ = 1 << 19


class _EncodedBatch(NamedTuple):
    """A batch of consecutive encoded documents. ``number`` identifies its output file within the task."""

    number: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    percentile: float = WIDTH_PERCENTILE,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, write the token ids, and return the manifest.

    Each task writes the files for one ``doc_id`` range, and task retries are idempotent. A null or empty
    text is stored as ``eos_id`` alone, and a document is never split across files. Rows with duplicate
    ids are all stored, ordered by text; rows with a null id are dropped. Empty input produces an empty
    manifest. Other columns are ignored, regardless of name. The write fails if ``folder`` already
    contains a manifest.
    """
    if not 0 < percentile <= 1:
        raise ValueError("percentile must be above 0 and at most 1")
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_file)
    uri = Location(spark, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_number, file_batches in groupby(
            _encode(batches, get_encoder(), eos_id, tokens_per_file),
            lambda batch: batch.number,
        ):
            file_name = f"tokens-{partition_id:06d}-{file_number:04d}.pfor"
            with new_file(f"{uri}/{file_name}") as stream:
                stats = _write_file(stream, file_batches, percentile)
            file_info = {
                "file": file_name,
                "part": np.int32(partition_id),
                "number": np.int32(file_number),
            }
            yield pa.RecordBatch.from_pylist([file_info | stats])

    texts = select_texts_with_id(documents)
    partitioned = texts.repartitionByRange(
        task_count(spark, total_bytes(texts)), "doc_id"
    )
    partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    uri = Location(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{uri}/{entry['file']}") as stream:
                yield from TokenFile(stream).documents(
                    entry["through"] - entry["n_tokens"]
                )

    manifest = read_manifest(spark, folder)
    files = with_running_totals(
        manifest, [], [col("part"), col("number")], through=col("n_tokens")
    )
    partitioned_files = files.repartition(max(manifest.count(), 1))
    return partitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file. ``bounds`` holds the token offsets of its ``doc_ids``."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream = stream
        footer_offset = stream.size() - struct.calcsize(FOOTER_FORMAT)
        num_blocks, num_docs, magic = struct.unpack(
            FOOTER_FORMAT, stream.read_at(struct.calcsize(FOOTER_FORMAT), footer_offset)
        )
        if magic != MAGIC_BYTES:
            raise ValueError("Not a whole token file")
        metadata_size = 8 * (num_blocks + 1 + 2 * num_docs)
        metadata = np.frombuffer(
            stream.read_at(metadata_size, footer_offset - metadata_size), "<i8"
        )
        self.index, self.doc_ids, lengths = np.split(
            metadata, [num_blocks + 1, num_blocks + 1 + num_docs]
        )
        self.bounds = lengths_to_offsets(lengths)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        offsets = self.index[start // BLOCK : -(-stop // BLOCK) + 1]
        words = np.frombuffer(
            self.stream.read_at(4 * (offsets[-1] - offsets[0]), 4 * offsets[0]), "<u4"
        )
        return unpack_blocks(words, offsets - offsets[0])[start % BLOCK :][
            : stop - start
        ]

    def documents(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        for doc_slice in slices_by_size(self.bounds, TOKENS_PER_READ):
            bounds = self.bounds[doc_slice.start : doc_slice.stop + 1]
            ids = self.tokens(bounds[0], bounds[-1]).astype("<u4", copy=False)
            buffers = [
                None,
                pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[doc_slice],
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
                }
            )


def _encode(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    tokens_per_file: int,
) -> Iterator[_EncodedBatch]:
    tokens_written = 0
    for batch in batches:
        for doc_slice in slices_by_size(
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy()),
            BATCH_BYTES * 7 // 8,
        ):
            ids, lengths = encoder.encode(batch["text"][doc_slice])
            ids = np.insert(ids, np.cumsum(lengths), eos_id)
            yield _EncodedBatch(
                tokens_written // tokens_per_file,
                batch["doc_id"].to_numpy()[doc_slice].copy(),
                lengths + 1,
                ids,
            )
            tokens_written += len(ids)


def _write_file(
    stream: pa.NativeFile, batches: Iterable[_EncodedBatch], percentile: float
) -> dict[str, int]:
    index = [np.zeros(1, np.int64)]
    doc_ids = []
    lengths = []

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            words, offsets = pack_blocks(ids, percentile)
            stream.write(words)
            index.append(index[-1][-1] + offsets[1:])

    pending = np.empty(0, np.uint32)
    for batch in batches:
        ids = np.concatenate([pending, batch.ids])
        full_blocks, pending = np.split(ids, [len(ids) - len(ids) % BLOCK])
        write_blocks(full_blocks)
        doc_ids.append(batch.doc_ids)
        lengths.append(batch.lengths)
    write_blocks(pending)

    block_offsets, ids, token_counts = map(np.concatenate, (index, doc_ids, lengths))
    stream.write(np.concatenate([block_offsets, ids, token_counts]).astype("<i8"))
    stream.write(
        struct.pack(FOOTER_FORMAT, len(block_offsets) - 1, len(ids), MAGIC_BYTES)
    )
    return {
        "first_doc_id": ids[0],
        "last_doc_id": ids[-1],
        "n_documents": len(ids),
        "n_tokens": token_counts.sum(),
    }
