"""Batch encoding and token counting with a pretrained tokenizer.

A text column is encoded in batches of equal byte size, regardless of row length. Batches end, and long
texts are split, only at safe boundaries: positions that no token can span. The pieces between these
boundaries are mostly words, so each worker caches them and encodes only cache misses. A long span
without whitespace is split where punctuation follows a letter or digit, or a digit follows a letter.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyworks.llm.corpus import select_texts
from tallyworks.llm.tasks import (
    lengths_to_offsets,
    once_per_worker,
    concat_ranges,
    release_arrow_memory,
    slices_by_size,
    text_bytes,
)

BATCH_BYTES = 4 << 20
# The tokenizer libraries need on the order of a hundred bytes of memory per input byte.
LIBRARY_CALL_BYTES = 64 << 10
# Combined size limit for the cached pieces, their token ids and their offsets.
MEMO_BYTES = 32 << 20
# Looking up a token takes six times the memory of its id.
LOOKUP_PIECES = 1 << 16
LONG_PIECE_BYTES = 4 << 10

# Normalizers that process the text on each side of a space independently.
SPLIT_SAFE_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 for characters that are letters in every version of Unicode: ASCII, Russian, and most kana and ideographs.
KNOWN_LETTER_PATTERN = rb"(?:[A-Za-z]|\xd0[\x90-\xbf]|\xd1[\x80-\x8f]|\xe3\x81[\x81-\xbf]|[\xe5-\xe8][\x80-\xbf]{2})"
PUNCTUATION = string.punctuation + "、。，"


def count_tokens(
    documents: DataFrame, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row. Only the counts are sent back to the JVM.

    Counts match the tokenizer library's for the full text, without BOS/EOS tokens, truncation or padding.
    A null or empty text has 0 bytes and 0 tokens. Rows are counted independently, including duplicates and
    rows with a null id. Other columns are ignored, regardless of name, and empty input produces no rows. Only
    a span with no safe boundary, such as one very long word, is passed to the library unsplit.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, batch_bytes)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().lengths(texts))

    return select_texts(documents).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], "Encoder"]:
    """Broadcast a ``.json`` (tokenizers) or ``.model`` (SentencePiece) file from the driver to the workers."""
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(
            f"A tokenizer file ends in .json or .model, unlike {path.name}"
        )
    return once_per_worker(spark, Encoder, path.read_bytes(), path.suffix, batch_bytes)


def splits_on_spaces(config: dict) -> bool:
    """Return whether a tokenizer is known to split at every space that follows a non-whitespace character."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_byte_level = [
        step["type"] == "ByteLevel" and not step["add_prefix_space"]
        for step in (first, *rest)
    ]
    splits_words = (
        first["type"] in ("Whitespace", "WhitespaceSplit")
        or first
        == {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        or (is_byte_level[0] and first.get("use_regex", True))
    )
    spans_whitespace = any(
        token["rstrip"] or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    return (
        splits_words
        and all(is_byte_level[1:])
        and all(step in SPLIT_SAFE_NORMALIZERS for step in normalizers)
        and not spans_whitespace
    )


def word_ends(config: dict) -> re.Pattern | None:
    """Build a UTF-8 regex whose matches end at non-whitespace safe boundaries. Assumes ``splits_on_spaces`` holds."""
    pre_tokenizer = config["pre_tokenizer"]
    added_tokens = config["added_tokens"]
    splits_by_char_class = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0][
        "type"
    ] in ("Split", "ByteLevel")
    if not splits_by_char_class or any(token["single_word"] for token in added_tokens):
        return None
    reserved = set("".join(token["content"] for token in added_tokens))
    punctuation, digits = (
        b"|".join(
            re.escape(character.encode())
            for character in characters
            if character not in reserved
        )
        or b"(?!)"
        for characters in (PUNCTUATION, string.digits)
    )
    return re.compile(
        b"[0-9](?=%b)|%b(?=%b|%b)"
        % (punctuation, KNOWN_LETTER_PATTERN, punctuation, digits)
    )


class Encoder:
    """A per-worker caching tokenizer. Texts are split only at boundaries known to be safe."""

    def __init__(self, model: bytes, suffix: str, batch_bytes: int) -> None:
        self.batch_bytes = batch_bytes
        self.splits = suffix == ".json" and splits_on_spaces(
            config := json.loads(model)
        )
        self.word_ends = word_ends(config) if self.splits else None
        self.encode_pieces = (
            _load_json_tokenizer(model)
            if suffix == ".json"
            else _load_sentencepiece(model)
        )
        self.ends_in_space = _build_whitespace_suffix_table()
        self._forget()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return sum(
            (counts for counts, _, _ in self._encoded_batches(texts)),
            np.zeros(len(texts), np.int64),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        ids = [np.empty(0, np.uint32)]
        lengths = np.zeros(len(texts), np.int64)
        for counts, starts, sizes in self._encoded_batches(texts):
            for offset in range(0, len(starts), LOOKUP_PIECES):
                chunk = slice(offset, offset + LOOKUP_PIECES)
                ids.append(self.known_ids[concat_ranges(starts[chunk], sizes[chunk])])
            lengths += counts
        return np.concatenate(ids), lengths

    def _encoded_batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's token count per text, and the offsets and lengths of its pieces in ``known_ids``."""
        data, offsets = text_bytes(texts)
        for bounds in self._batches(data, offsets):
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
            pieces = pa.Array.from_buffers(
                pa.large_binary(), len(bounds) - 1, buffers
            ).dictionary_encode()
            cache_indices = self._entries(pieces.dictionary)
            dict_indices = pieces.indices.to_numpy()
            starts = self.known_offsets[cache_indices]
            sizes = (self.known_offsets[cache_indices + 1] - starts)[dict_indices]
            first_pieces = np.searchsorted(bounds, offsets.clip(bounds[0], bounds[-1]))
            yield np.diff(lengths_to_offsets(sizes)[first_pieces]), starts[
                dict_indices
            ], sizes

    def _batches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the byte offsets of each batch's safe boundaries, including its start and end."""
        prev_end = 0
        for start in range(0, len(data), self.batch_bytes):
            window = data[start : start + self.batch_bytes]
            is_boundary = np.zeros(len(window) + 1, bool)
            is_boundary[
                offsets[(offsets > start) & (offsets <= start + len(window))] - start
            ] = True
            if self.splits:
                space_indices = np.flatnonzero(
                    (window == ord(" ")) | (window == ord("\n"))
                )
                preceding_bytes = (
                    data.take(space_indices + (start - lookback), mode="clip")
                    for lookback in (2, 1)
                )
                is_boundary[
                    space_indices[~self.ends_in_space[tuple(preceding_bytes)]]
                ] = True
            split_points = np.flatnonzero(is_boundary[1:]) + (start + 1)
            if len(split_points):
                yield self._dividing_long_pieces(
                    data, np.concatenate([[prev_end], split_points])
                )
                prev_end = split_points[-1]

    def _dividing_long_pieces(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        split_points = []
        for piece_index in (
            np.flatnonzero(np.diff(bounds) > LONG_PIECE_BYTES) if self.word_ends else ()
        ):
            position, end = bounds[piece_index : piece_index + 2].tolist()
            while match := self.word_ends.search(
                data.data, position + LONG_PIECE_BYTES, end
            ):
                split_points.append(position := match.end())
        return np.sort(np.append(bounds, split_points)) if split_points else bounds

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, encoding and caching any misses."""
        if (
            self.known.nbytes + self.known_ids.nbytes + self.known_offsets.nbytes
            > MEMO_BYTES
        ):
            self._forget()
        piece_indices = (
            pc.index_in(self.known, value_set=pieces).fill_null(-1).to_numpy()
        )
        release_arrow_memory()
        cache_indices = np.full(len(pieces), -1)
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices[piece_indices[hits]] = hits
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(misses))

        ids = []
        offsets = [self.known_offsets[-1:].copy()]
        for chunk in slices_by_size(
            lengths_to_offsets(pc.binary_length(misses).to_numpy()), LIBRARY_CALL_BYTES
        ):
            encoded = self.encode_pieces(
                [
                    piece.decode(errors="replace")
                    for piece in misses[chunk].to_numpy(False)
                ]
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            offsets.append(offsets[-1][-1] + np.cumsum(list(map(len, encoded))))
        self.known = pa.concat_arrays([self.known, misses])
        release_arrow_memory()
        self.known_ids = np.concatenate([self.known_ids, *ids])
        self.known_offsets = np.concatenate([self.known_offsets, *offsets[1:]])
        return cache_indices

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.known_ids, self.known_offsets = np.empty(0, np.uint32), np.zeros(
            1, np.int64
        )


def _load_json_tokenizer(model: bytes) -> Callable[[list[str]], list[list[int]]]:
    # A task has one core; the library would otherwise start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_sentencepiece(model: bytes) -> Callable[[list[str]], list[list[int]]]:
    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: processor.encode(texts, num_threads=1)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table from a text's last two bytes to whether it may end in Unicode whitespace."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = space.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table
