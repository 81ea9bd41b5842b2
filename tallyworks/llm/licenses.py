"""Detect license grants and notices in text, tolerating minor changes to wording, line wrapping and punctuation.

Templates and documents are both fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003). Looking up
a document's fingerprints in an inverted index of the templates yields candidates, each a template and a range
of diagonals. Each candidate is then scored by a word-level Smith-Waterman alignment banded around that range.
"""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyworks.llm.corpus import select_texts
from tallyworks.llm.license_templates import (
    DECLARED_LICENSE,
    LicenseTemplate,
    common_templates,
)
from tallyworks.llm.tasks import once_per_worker
from tallyworks.llm.words import extract_normalized_words, hash_ngrams, find_word_spans

# Any three consecutive words shared by a text and a template are guaranteed to produce a common fingerprint.
NGRAM_WORDS = 2
WINDOW_NGRAMS = 2
MIN_COVERAGE = 0.8
# Maximum distance, in words, between an alignment and the diagonals with fingerprint hits.
BAND_WORDS = 8
MATCH_SCORE, EDIT_COST = 2, 1
# Limits the broadcast size. The full texts of all SPDX licenses total about 5 MB.
MAX_TEMPLATE_CHARS = 16 << 20
FILTER_BITS = 20
MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)
# Treat typographic quotes, dashes, non-breaking spaces, etc. as word separators, like their ASCII equivalents.
NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
SPDX_EXPRESSION = re.compile(
    rf"[ \t]*:[ \t]*({SPDX_ID}(?:\)* +(?:OR|AND|WITH) +{SPDX_ID}\)*)*)"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id`` and the license ``matches`` in its full text, ordered by position.

    Each match has a ``license``, a ``coverage`` (the fraction of template words matched in order), and zero-based
    character offsets ``start`` and ``end`` (exclusive). Overlaps are resolved by highest score, then highest
    coverage, then template order. For an SPDX tag, the full expression is returned verbatim, even if unrecognized.
    Null or empty texts have no matches. Rows are scanned independently, including very long texts, duplicates and
    rows with a null id. Other columns are ignored regardless of name, and empty input produces an empty result.
    """
    templates = common_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "The templates are too large for one index; scan for a part of them at a time"
        )
    if any(
        len(extract_normalized_words(template.text.encode()))
        < NGRAM_WORDS + WINDOW_NGRAMS - 1
        for template in templates
    ):
        raise ValueError("A template needs at least three words")
    get_index = once_per_worker(
        documents.sparkSession, TemplateIndex, list(map(tuple, templates)), min_coverage
    )
    result_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))

    @arrow_udf(MATCHES_SCHEMA)
    def find_matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                get_index().matches(text.as_py())
                for text in texts.cast(pa.large_binary())
            ],
            result_type,
        )

    # The UDF is deterministic; asNondeterministic() only stops the optimizer from re-evaluating it per reference.
    return select_texts(documents).select(
        "doc_id", find_matches.asNondeterministic()("text").alias("matches")
    )


class Alignment(NamedTuple):
    """A local alignment of ``matched`` template words within the text's word range [``first``, ``stop``)."""

    score: int
    matched: int
    first: int
    stop: int


def winnow(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprints and their positions, taking the minimum n-gram hash per window (rightmost on ties)."""
    hashes = hash_ngrams(words, NGRAM_WORDS)
    num_windows = max(len(hashes) - WINDOW_NGRAMS + 1, 0)
    min_hashes = hashes[:num_windows]
    min_offsets = np.zeros(num_windows, np.int64)
    for offset in range(1, WINDOW_NGRAMS):
        shifted = hashes[offset : offset + num_windows]
        min_offsets = np.maximum(min_offsets, offset * (shifted <= min_hashes))
        min_hashes = np.minimum(shifted, min_hashes)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[np.arange(num_windows) + min_offsets] = True
    positions = np.flatnonzero(is_selected)
    return hashes[positions], positions


def banded_alignment(
    template_words: list[bytes], words: list[bytes], low: int, high: int
) -> Alignment:
    """Return the best local alignment, restricting template word i to text positions i + ``low`` to i + ``high``."""
    best = Alignment(0, 0, 0, 0)
    empty_cell = (0, 0, 0)
    # One cell per diagonal: the score, matched word count and start position of the best alignment ending there.
    prev_row = [empty_cell] * (high - low + 3)
    for row_idx, template_word in enumerate(template_words):
        curr_row = [empty_cell] * len(prev_row)
        for position in range(
            max(row_idx + low, 0), min(row_idx + high + 1, len(words))
        ):
            diagonal_idx = position - row_idx - low + 1
            score, matched, start = max(
                prev_row[diagonal_idx],
                prev_row[diagonal_idx + 1],
                curr_row[diagonal_idx - 1],
            )
            cell = (
                (score - EDIT_COST, matched, start) if score > EDIT_COST else empty_cell
            )
            if words[position] == template_word:
                score, matched, start = prev_row[diagonal_idx]
                cell = max(
                    cell,
                    (score + MATCH_SCORE, matched + 1, start if matched else position),
                )
                if cell[0] > best.score:
                    best = Alignment(*cell, position + 1)
            curr_row[diagonal_idx] = cell
        prev_row = curr_row
    return best


class TemplateIndex:
    """Inverted index mapping each fingerprint to its (template index, word position) postings."""

    def __init__(self, templates: Sequence[tuple], min_coverage: float) -> None:
        self.min_coverage = min_coverage
        self.templates = [LicenseTemplate(*template) for template in templates]
        self.words = [
            extract_normalized_words(template.text.encode())
            for template in self.templates
        ]
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.fewest_hits = []
        self.may_be_known = np.zeros(1 << FILTER_BITS, bool)
        for template_idx, words in enumerate(self.words):
            fingerprints, positions = winnow(words)
            for fingerprint, position in zip(fingerprints.tolist(), positions.tolist()):
                self.postings[fingerprint].append((template_idx, position))
            self.may_be_known[fingerprints >> 64 - FILTER_BITS] = True
            # A missing word invalidates every window containing it. Require half of the expected remaining hits.
            intact_fraction = 1 - (1 - min_coverage) * (NGRAM_WORDS + WINDOW_NGRAMS - 1)
            self.fewest_hits.append(max(intact_fraction * len(positions) / 2, 1))
        self.required = [
            [
                _join_words(extract_normalized_words(phrase.encode()))
                for phrase in t.required
            ]
            for t in self.templates
        ]
        self.needs = list(map(Counter, self.words))

    def matches(self, text: bytes) -> list[dict]:
        if not text.isascii():
            text = NON_ASCII_SEPARATOR.sub(" ", text.decode(errors="replace")).encode()
        words = extract_normalized_words(text)
        hits = [
            (alignment, alignment.matched / len(self.words[template_idx]), template_idx)
            for template_idx, low, high in self._candidates(words)
            for alignment in self._alignments(template_idx, words, low, high)
        ]
        if not hits:
            return []
        decoded = text.decode()
        word_spans = find_word_spans(text)
        is_covered = np.zeros(len(words), bool)
        matches = []
        for (_, _, start, stop), coverage, template_idx in sorted(
            hits, key=lambda hit: (-hit[0].score, -hit[1], hit[2])
        ):
            if not is_covered[start:stop].any() and (
                resolved := _resolve_license(
                    self.templates[template_idx], decoded, word_spans[stop - 1][1]
                )
            ):
                is_covered[start : bisect_right(word_spans, (resolved["end"], 0))] = (
                    True
                )
                matches.append(
                    {"coverage": coverage, "start": word_spans[start][0], **resolved}
                )
        return sorted(matches, key=lambda match: match["start"])

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the template index and band limits wherever a template has enough hits on nearby diagonals."""
        fingerprints, positions = winnow(words)
        passes_filter = self.may_be_known[
            (fingerprints >> 64 - FILTER_BITS).view(np.int64)
        ]
        diagonals_by_template = defaultdict(list)
        for fingerprint, position in zip(
            fingerprints[passes_filter].tolist(), positions[passes_filter].tolist()
        ):
            for template_idx, template_position in self.postings.get(fingerprint, ()):
                diagonals_by_template[template_idx].append(position - template_position)
        for template_idx, diagonals in diagonals_by_template.items():
            diagonals.sort()
            max_spread = BAND_WORDS + len(self.words[template_idx]) // 4
            start = 0
            while start + self.fewest_hits[template_idx] <= len(diagonals):
                stop = bisect_right(diagonals, diagonals[start] + max_spread)
                if stop - start >= self.fewest_hits[template_idx]:
                    yield template_idx, diagonals[start] - BAND_WORDS, diagonals[
                        stop - 1
                    ] + BAND_WORDS
                    start = stop
                else:
                    start += 1

    def _alignments(
        self, template_idx: int, words: list[bytes], low: int, high: int
    ) -> Iterator[Alignment]:
        """Yield every occurrence of a template in a band, masking each alignment before searching for the next."""
        template_words = self.words[template_idx]
        offset = max(low, 0)
        band_words = words[offset : high + len(template_words)]
        min_matched = self.min_coverage * len(template_words) - 1e-9
        while (
            self._has_required(template_idx, band_words)
            and (Counter(band_words) & self.needs[template_idx]).total() >= min_matched
        ):
            score, matched, start, stop = banded_alignment(
                template_words, band_words, low - offset, high - offset
            )
            if matched < max(min_matched, 1):
                return
            if self._has_required(template_idx, band_words[start:stop]):
                yield Alignment(score, matched, offset + start, offset + stop)
            band_words[start:stop] = [b""] * (stop - start)

    def _has_required(self, template_idx: int, words: list[bytes]) -> bool:
        text = _join_words(words)
        return all(phrase in text for phrase in self.required[template_idx])


def _resolve_license(template: LicenseTemplate, text: str, end: int) -> dict | None:
    """Return a match's ``license`` and ``end`` based on the text after it, or None if that text invalidates it."""
    if template.license == DECLARED_LICENSE:
        spdx_match = SPDX_EXPRESSION.match(text, end)
        return spdx_match and {"license": spdx_match[1], "end": spdx_match.end()}
    if template.unless_before and re.compile(template.unless_before).match(text, end):
        return None
    return {"license": template.license, "end": end}


def _join_words(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "
