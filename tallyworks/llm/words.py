"""Tokenize text for matching that ignores ASCII punctuation and case, and map words to their source spans."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyworks.llm.tasks import lengths_to_offsets, splitmix64, text_bytes

# Word characters are ASCII letters, digits and all non-ASCII characters.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return a flat word array with per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def extract_normalized_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize all texts like ``extract_normalized_words``, returning the same format as ``split_words``."""
    data, offsets = text_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE)),
    ]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def find_word_spans(text: bytes) -> list[tuple[int, int]]:
    """Return the zero-based character span in ``text`` of each word from ``extract_normalized_words``."""
    return [match.span() for match in _WORD.finditer(text.decode(errors="replace"))]


def hash_ngrams(words: list[bytes], size: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``size`` words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for offset in range(size):
        ngram_hashes = (
            ngram_hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + len(ngram_hashes)]
        )
    return splitmix64(ngram_hashes)
