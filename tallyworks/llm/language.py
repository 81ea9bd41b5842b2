"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's sample, using the sample's
suffix automaton. The phrase count times the logarithm of the sample length estimates the text's cross entropy,
and the language with the lowest cross entropy is predicted.
"""

import math
import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tallyworks.llm.corpus import select_texts
from tallyworks.llm.tasks import (
    lengths_to_offsets,
    once_per_worker,
    slices_by_size,
    text_bytes,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
SAMPLE_ROWS = 128
PASSAGE_CHARS = 256
MAX_LANGUAGES = 256
SLOTS_PER_ROW = 8
# Parsing is vectorized across thousands of fixed-size lanes. These two settings affect speed only, not results.
LANE_BYTES = 384
RUN_UP_BYTES = 96
BATCH_BYTES = 2 << 20
# Sentinel bytes that never occur in UTF-8, so they cannot match any text.
END_SYMBOL = 0xFF
SEPARATOR = b"\xfe"

_NON_LETTER_BYTES = bytes(
    code for code in range(128) if chr(code) not in string.ascii_lowercase
)
_NON_LETTER_TO_SPACE = bytes.maketrans(_NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES))


def sample_languages(
    labelled: DataFrame,
    rows: int = SAMPLE_ROWS,
    passage_chars: int = PASSAGE_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, list[str]]:
    """Build the model by sampling one passage from each of up to ``rows`` texts per ``lang``.

    Both the texts and the passage offsets are selected by text hash. The three limits bound how much data is
    collected and broadcast; exceeding ``max_languages`` raises ``ValueError``. Rows with a null language or no
    letters are ignored, and duplicate texts count once.
    """
    valid_df = labelled.where(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    text_hash = xxhash64("text")
    start = (
        pmod(text_hash, greatest(length("text") - passage_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    entry = struct(text_hash, substring("text", start, passage_chars).alias("passage"))
    # Partial aggregation limits each task to one passage per hash bucket, regardless of input size or duplicates.
    buckets = valid_df.groupBy(
        col("lang").cast("string").alias("lang"),
        pmod(text_hash, lit(SLOTS_PER_ROW * rows)),
    )
    sampled_passages = F.slice(sort_array(collect_list("entry")), 1, rows)["passage"]
    samples = (
        buckets.agg(F.min(entry).alias("entry"))
        .groupBy("lang")
        .agg(sampled_passages)
        .take(max_languages + 1)
    )
    if len(samples) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")
    return dict(sorted(samples))


def identify_languages(
    documents: DataFrame, samples: Mapping[str, list[str]]
) -> DataFrame:
    """Predict each row's language from its full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the relative reduction in cross entropy compared with the second-best language. It is 0 for a
    tie, which is broken by language name, and 1 if the model has only one language. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if ``samples`` is empty. Rows are classified independently,
    including very long texts, duplicates and rows with a null id. Other columns are ignored regardless of name,
    and empty input produces an empty result.
    """
    languages = np.array([*sorted(samples), UNDETERMINED])
    get_automata = once_per_worker(
        documents.sparkSession,
        _build_automata,
        [samples[lang] for lang in languages[:-1]],
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = pc.binary_length(batch["text"]).to_numpy() + 1
            for chunk in (
                batch[row_slice]
                for row_slice in slices_by_size(
                    lengths_to_offsets(row_sizes), BATCH_BYTES
                )
            ):
                entropies = np.vstack(
                    [
                        *cross_entropies(get_automata(), chunk["text"]),
                        np.full((2, len(chunk)), np.inf),
                    ]
                )
                best, second_best = np.sort(entropies, axis=0)[:2]
                is_identifiable = chunk["has_letter"].to_numpy(
                    zero_copy_only=False
                ) & np.isfinite(best)
                score = 1 - np.divide(
                    best, second_best, out=np.ones(len(chunk)), where=is_identifiable
                )
                predictions = languages[
                    np.where(is_identifiable, entropies.argmin(axis=0), -1)
                ]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "lang_pred": predictions,
                        "score": score,
                    }
                )

    texts_df = select_texts(documents).withColumn(
        "has_letter", col("text").rlike(LETTER_PATTERN)
    )
    return texts_df.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


class SuffixAutomaton:
    """Automaton that accepts every substring of a sample (Blumer et al., 1985), used for longest-match parsing.

    A missing transition falls back to the root's transition for the same symbol and starts a new phrase. A symbol
    that does not occur in the sample forms its own phrase.
    """

    def __init__(self, sample: bytes) -> None:
        transitions: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for symbol in sample:
            state, last = last, len(transitions)
            transitions.append({})
            lengths.append(lengths[state] + 1)
            suffix_links.append(0)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = next_state = transitions[state][symbol]
            if lengths[next_state] > lengths[state] + 1:
                transitions.append(dict(transitions[next_state]))
                lengths.append(lengths[state] + 1)
                suffix_links.append(suffix_links[next_state])
                suffix_links[next_state] = suffix_links[last] = clone = (
                    len(transitions) - 1
                )
                while state >= 0 and transitions[state][symbol] == next_state:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]

        self.phrase_cost = math.log(len(sample) + 2)
        # Symbols absent from the sample share row 0. Each entry is 2 * target state, plus 1 if a phrase starts.
        in_sample = np.isin(np.arange(256), list(transitions[0]))
        symbol_rows = np.where(in_sample, in_sample.cumsum(), 0)
        table = np.ones(
            (in_sample.sum() + 1, len(transitions)),
            np.min_scalar_type(2 * len(transitions)),
        )
        for symbol, target in transitions[0].items():
            table[symbol_rows[symbol]] = 2 * target + 1
        for state, targets in enumerate(transitions[1:], 1):
            for symbol, target in targets.items():
                table[symbol_rows[symbol], state] = 2 * target
        self.rows = symbol_rows * len(transitions)
        self.table = table.ravel()

    def phrase_starts(self, lanes: np.ndarray) -> np.ndarray:
        """Flag each byte that starts a phrase, given text in column-major order with one lane per column.

        Parses that start at different offsets converge quickly. Each lane's initial state is therefore predicted
        from the tail of the previous lane, and the few mispredicted lanes are reparsed sequentially.
        """
        predicted_states = np.append(
            0, self._parse(lanes[-RUN_UP_BYTES:, :-1], 0)[-1] >> 1
        )
        entries = self._parse(lanes, predicted_states)
        table, reparsed_until = memoryview(self.table), 0
        for mismatch_idx in np.flatnonzero(
            predicted_states[1:] != entries[-1, :-1] >> 1
        ).tolist():
            lane = max(mismatch_idx + 1, reparsed_until)
            while (
                lane < len(predicted_states)
                and predicted_states[lane] != (entry := int(entries[-1, lane - 1])) >> 1
            ):
                entries[:, lane] = [
                    entry := table[row + (entry >> 1)]
                    for row in self.rows[lanes[:, lane]].tolist()
                ]
                reparsed_until = lane = lane + 1
        return (entries.astype(np.uint8) & 1).T.ravel()

    def _parse(self, lanes: np.ndarray, states: np.ndarray | int) -> np.ndarray:
        entries = np.empty(lanes.shape, self.table.dtype)
        for symbols, step_entries in zip(lanes, entries):
            states = (
                self.table.take(
                    self.rows.take(symbols) + states, out=step_entries, mode="clip"
                )
                >> 1
            )
        return entries


def cross_entropies(
    automata: list[SuffixAutomaton], texts: pa.Array
) -> Iterator[np.ndarray]:
    """Yield the estimated cross entropy (total phrase cost) of each text, as one array per automaton."""
    data, offsets = _normalise_texts(texts)
    text_starts = offsets[:-1] + np.arange(len(texts))
    terminated = np.insert(data, offsets[1:], END_SYMBOL)
    lanes = np.ascontiguousarray(
        np.pad(terminated, (0, -len(terminated) % LANE_BYTES)).reshape(-1, LANE_BYTES).T
    )
    for automaton in automata:
        phrase_counts = (
            np.add.reduceat(
                automaton.phrase_starts(lanes)[: len(terminated)],
                text_starts,
                dtype=np.uint32,
            )
            - 1
        )
        yield phrase_counts * automaton.phrase_cost


def _build_automata(samples: list[list[str]]) -> list[SuffixAutomaton]:
    normalised = (
        _normalise_texts(pa.array(passages, pa.string())) for passages in samples
    )
    return [
        SuffixAutomaton(SEPARATOR.join(np.split(data, offsets[1:-1])))
        for data, offsets in normalised
    ]


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``text_bytes`` of the lowercased texts, collapsing each run of ASCII non-letters to one space."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.tobytes().translate(_NON_LETTER_TO_SPACE), np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    extra_spaces = extra_spaces[~np.isin(extra_spaces, offsets)]
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )
