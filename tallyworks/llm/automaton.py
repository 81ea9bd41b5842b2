"""An Aho-Corasick automaton (1975) over all word n-grams in a set of texts, stored in flat arrays.

The alphabet consists of words, and the trie contains every suffix of every text, truncated to the window size.
A state is a (position, depth) pair identifying the first occurrence of a sequence of ``depth`` words. Most
transitions follow the text from that position and need no storage. Only branching transitions are stored, and each
word adds at most one. Because the trie contains every suffix of a state, the failure link points to the same sequence
without its first word. Memory use is about 35 bytes per input word, regardless of window size.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.tasks import concat_ranges
from tallyworks.llm.words import split_normalized_words

# Separates texts and also represents out-of-vocabulary words.
SEPARATOR_ID = 0
# A state depends only on the last window of words, so input is split into short lanes for a vectorized scan.
LANE_WORDS = 96


class Automaton(NamedTuple):
    """An n-gram matcher. ``symbols`` holds the concatenated texts as 1-based ``vocabulary`` IDs.

    The suffix at each position shares a prefix of ``shared`` words with the earlier suffix at ``parents``.
    ``openers`` holds the root transitions; ``branches`` and ``targets`` hold all other stored transitions.
    ``outputs`` holds the accepting states, one per occurrence, with their source text indices in ``owners``.
    ``lengths`` holds the distinct depths of those states.
    """

    window: int
    vocabulary: pa.Array
    symbols: np.ndarray
    parents: np.ndarray
    shared: np.ndarray
    openers: np.ndarray | None = None
    branches: np.ndarray | None = None
    targets: np.ndarray | None = None
    outputs: np.ndarray | None = None
    owners: np.ndarray | None = None
    lengths: np.ndarray | None = None

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> "Automaton":
        """Build an automaton that maps n-grams to text indices. A text shorter than ``window`` is one n-gram."""
        words, offsets = split_normalized_words(texts)
        encoded = words.dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy() + 1, offsets, SEPARATOR_ID)
        parents = np.zeros(len(symbols), np.int32)
        prefix_lengths = np.zeros(len(symbols), np.min_scalar_type(window))
        return (
            cls(window, encoded.dictionary, symbols, parents, prefix_lengths)
            ._with_trie()
            ._with_outputs(offsets)
        )

    def find(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, length and output state of every match in tokenized texts, sorted by start."""
        positions, depths = self._run(
            np.insert(self._numbered(words), offsets[:-1], SEPARATOR_ID)
        )
        separator_indices = offsets[:-1] + np.arange(len(offsets) - 1)
        positions = np.delete(positions, separator_indices)
        depths = np.delete(depths, separator_indices)
        match_batches = [np.empty((3, 0), np.int64)]
        for length in self.lengths.tolist():
            ends = np.flatnonzero(depths >= length)
            states = self._key(
                self._first_places(positions[ends] + depths[ends] - length, length),
                length,
            )
            is_output = (
                self.outputs.take(np.searchsorted(self.outputs, states), mode="clip")
                == states
            )
            match_batches.append(
                np.stack([ends - length + 1, np.full(len(ends), length), states])[
                    :, is_output
                ]
            )
        matches = np.hstack(match_batches)
        return tuple(matches[:, np.argsort(matches[0])])

    def owners_of(self, outputs: np.ndarray) -> np.ndarray:
        """Return the indices of the source texts containing any of the n-grams in ``outputs``."""
        starts, stops = (
            np.searchsorted(self.outputs, np.unique(outputs), side)
            for side in ("left", "right")
        )
        return np.unique(self.owners[concat_ranges(starts, stops - starts)])

    def _with_trie(self) -> "Automaton":
        """Build the trie breadth-first. Each suffix shares an earlier suffix's path until they diverge."""
        symbols = self.symbols
        parents = self.parents
        suffixes = np.flatnonzero(self.symbols).astype(np.int32)
        branches, targets = [], []
        for depth in range(self.window):
            suffixes = suffixes[
                (self.shared[suffixes] == depth)
                & (symbols[suffixes + depth] != SEPARATOR_ID)
            ]
            diverging = suffixes[
                symbols[suffixes + depth] != symbols[parents[suffixes] + depth]
            ]
            transitions = self._move(
                parents[diverging], depth, symbols[diverging + depth]
            )
            transitions, first_indices, inverse = np.unique(
                transitions, return_index=True, return_inverse=True
            )
            new_nodes = diverging[first_indices]
            new_node_parents = parents[diverging[first_indices]]
            parents[diverging], self.shared[suffixes] = new_nodes[inverse], depth + 1
            parents[new_nodes], self.shared[new_nodes] = new_node_parents, depth
            branches.append(transitions)
            targets.append(new_nodes)
        root_targets = np.append(0, targets[0]).astype(np.int32)
        # A sentinel that matches no state replaces the root transitions, so the table is never empty.
        keys = np.concatenate([[0], *branches[1:]])
        next_nodes = np.concatenate([root_targets[:1], *targets[1:]])
        order = np.argsort(keys)
        return self._replace(
            openers=root_targets, branches=keys[order], targets=next_nodes[order]
        )

    def _with_outputs(self, offsets: np.ndarray) -> "Automaton":
        word_counts = np.diff(offsets)
        text_ids = np.arange(len(offsets) - 1, dtype=np.int32)
        lengths = np.minimum(word_counts, self.window)
        ngram_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        depths = lengths.repeat(ngram_counts)
        outputs = self._key(
            self._first_places(
                concat_ranges(offsets[:-1] + text_ids + 1, ngram_counts), depths
            ),
            depths,
        )
        order = np.argsort(outputs)
        source_ids = text_ids.repeat(ngram_counts)[order]
        return self._replace(
            outputs=outputs[order],
            owners=source_ids,
            lengths=np.unique(lengths[word_counts > 0]),
        )

    def _numbered(self, words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.vocabulary, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = np.full(len(encoded.dictionary), SEPARATOR_ID, np.int32)
        word_ids[dict_indices[dict_indices >= 0]] = (
            np.flatnonzero(dict_indices >= 0) + 1
        )
        return word_ids[encoded.indices.to_numpy()]

    def _run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state after each symbol. Each lane warms up on the words that precede it."""
        warmup = self.window - 1
        num_lanes = len(symbols) // LANE_WORDS + 1
        padded = np.pad(symbols, (warmup, LANE_WORDS))
        states = np.empty((LANE_WORDS, 2, num_lanes), np.int32)
        positions = depths = np.zeros(num_lanes, np.int32)
        for step in range(-warmup, LANE_WORDS):
            positions, depths = self._advance(
                positions,
                depths,
                padded[warmup + step :: LANE_WORDS][:num_lanes].copy(),
            )
            states[max(step, 0)] = positions, depths
        return tuple(states.transpose(1, 2, 0).reshape(2, -1)[:, : len(symbols)])

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane by one word, following failure links until a transition matches or the root is reached."""
        new_positions = self.openers[word_ids]
        new_depths = (word_ids != SEPARATOR_ID).astype(np.int32)
        lanes = np.flatnonzero(new_depths * depths)
        positions = positions[lanes]
        depths = depths[lanes]
        word_ids = word_ids[lanes]
        while len(lanes):
            transitions = self._move(positions, depths, word_ids)
            indices = np.searchsorted(self.branches, transitions, side="right") - 1
            extends_match = (self.symbols[positions + depths] == word_ids) & (
                depths < self.window
            )
            targets = np.where(
                extends_match,
                positions,
                self.targets[indices] * (self.branches[indices] == transitions),
            )
            matched = np.flatnonzero(targets)
            unmatched = np.flatnonzero((targets == 0) & (depths > 1))
            new_positions[lanes[matched]], new_depths[lanes[matched]] = (
                targets[matched],
                depths[matched] + 1,
            )
            lanes = lanes[unmatched]
            depths = depths[unmatched] - 1
            word_ids = word_ids[unmatched]
            positions = self._first_places(positions[unmatched] + 1, depths)
        return new_positions, new_depths

    def _first_places(
        self, positions: np.ndarray, depths: np.ndarray | int
    ) -> np.ndarray:
        """Find the first occurrence of the ``depths`` words at each position. Modifies ``positions`` in place."""
        depths = np.broadcast_to(depths, positions.shape)
        unresolved = np.flatnonzero(self.shared[positions] >= depths)
        while len(unresolved):
            positions[unresolved] = self.parents[positions[unresolved]]
            unresolved = unresolved[
                self.shared[positions[unresolved]] >= depths[unresolved]
            ]
        return positions

    def _key(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return positions.astype(np.int64) * (self.window + 1) + depths

    def _move(
        self, positions: np.ndarray, depths: np.ndarray | int, word_ids: np.ndarray
    ) -> np.ndarray:
        return self._key(positions, depths) * (len(self.vocabulary) + 1) + word_ids
