"""Compare probe documents with target documents within a tile, a bounded subset of an LSH bucket.

Pairs are materialized only as a matrix inside the task. The output is either rows that need text verification
or edges that merge two components, so a task never emits more rows than it reads.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.probminhash import (
    TAG_BITS,
    ShingleBag,
    probability_jaccard,
    similarity_upper_bounds,
    weighted_shingles,
)
from tallyworks.llm.tasks import run_starts

# A pair is verified unless its estimated similarity is this many standard deviations below the threshold.
ESTIMATE_MARGIN = 4.5
PAIRS_PER_BATCH = 1 << 15
ROUNDING_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Near-duplicate detection settings. The default bands find a pair at the threshold with probability 0.99995."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5

    def band_keys(self, tags: np.ndarray) -> np.ndarray:
        """Pack each band's tags into one 64-bit key, truncating them to fit."""
        shifts, mask = self._layout()
        return (
            (tags.reshape(len(tags), self.bands, -1).astype(np.int64) & mask) << shifts
        ).sum(axis=2)

    def tags(self, band_keys: np.ndarray) -> np.ndarray:
        shifts, mask = self._layout()
        return (
            (band_keys[:, :, None] >> shifts & mask)
            .astype(np.uint16)
            .reshape(len(band_keys), -1)
        )

    def fewest_agreements(self) -> float:
        expected = self.bands * self.band_registers * self.threshold
        return expected - ESTIMATE_MARGIN * math.sqrt(expected * (1 - self.threshold))

    def _layout(self) -> tuple[np.ndarray, int]:
        bits = min(63 // self.band_registers, TAG_BITS)
        return bits * np.arange(self.band_registers), (1 << bits) - 1


def screen_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows whose signatures indicate a possible match with another row in the same tile."""
    for rows in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(rows), bool)
        for tile, probes, targets in _candidates(rows, similarity):
            is_candidate[tile][probes] = is_candidate[tile][targets] = True
        yield from rows.filter(is_candidate).to_batches()


def verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs against their texts and yield a spanning forest of the matches, keyed by ``label``."""
    for rows in _rebatch_by_tile(batches):
        labels, texts, edges = rows["label"].to_numpy(), rows["text"], []
        for tile, probes, targets in _candidates(rows, similarity):
            bags = [
                weighted_shingles(text.as_py(), similarity.shingle_words)
                for text in texts[tile]
            ]
            edges += _find_spanning_edges(
                bags,
                labels[tile].copy(),
                probes,
                targets,
                similarity.threshold - ROUNDING_TOLERANCE,
            )
        roots, nodes = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": nodes, "root": roots})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``tile`` so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        last_tile_start = run_starts(rows["tile"].to_numpy())[-1]
        pending = rows.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _candidates(
    rows: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's candidate pairs. A pair matching in several bands is assigned to the lowest ``turn``."""
    keys = (
        rows["signature"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    tags = similarity.tags(keys)
    min_matches = similarity.fewest_agreements()
    labels, is_probe, is_target = (
        rows[name].to_numpy() for name in ("label", "probe", "target")
    )
    is_earlier = (
        _order_bands(rows["crowded_bands"].combine_chunks(), similarity.bands)
        < rows["turn"].to_numpy()[:, None]
    )
    # Keys are never negative, so a unique negative value per row prevents matches in the remaining bands.
    earlier_keys = np.where(is_earlier, keys, -1 - np.arange(len(rows))[:, None])
    for start, stop in pairwise(
        [*run_starts(rows["tile"].to_numpy()).tolist(), len(rows)]
    ):
        tile = slice(start, stop)
        pair_mask = is_probe[tile, None] & is_target[tile]
        unique_pair_mask = pair_mask & np.where(
            pair_mask.T,
            labels[tile, None] < labels[tile],
            labels[tile, None] != labels[tile],
        )
        probes, targets = np.nonzero(unique_pair_mask)
        tile_earlier_keys = earlier_keys[tile].compress(
            is_earlier[tile].any(axis=0), axis=1
        )
        tile_tags = tags[tile]
        is_candidate = np.zeros(len(probes), bool)
        for offset in range(0, len(probes), PAIRS_PER_BATCH):
            left = probes[offset : offset + PAIRS_PER_BATCH]
            right = targets[offset : offset + PAIRS_PER_BATCH]
            unseen = np.flatnonzero(
                (tile_earlier_keys[left] != tile_earlier_keys[right]).all(axis=1)
            )
            is_candidate[offset + unseen] = (
                tile_tags[left[unseen]] == tile_tags[right[unseen]]
            ).sum(axis=1) >= min_matches
        if is_candidate.any():
            yield tile, probes[is_candidate], targets[is_candidate]


def _order_bands(crowded_bands: pa.Array, num_bands: int) -> np.ndarray:
    """Rank each row's bands. Bands with oversized buckets come last because their pairs are expensive to compare."""
    ranks = np.tile(np.arange(num_bands), (len(crowded_bands), 1))
    ranks[
        pc.list_parent_indices(crowded_bands).to_numpy(),
        crowded_bands.flatten().to_numpy(),
    ] += num_bands
    return ranks


def _find_spanning_edges(
    bags: list[ShingleBag],
    labels: np.ndarray,
    probes: np.ndarray,
    targets: np.ndarray,
    threshold: float,
) -> Iterator[list[int]]:
    """Yield edges for similar pairs, skipping those already connected so that n duplicates take n comparisons."""
    starts = run_starts(probes)
    for probe, candidates in zip(probes[starts], np.split(targets, starts[1:])):
        candidates = candidates[labels[candidates] != labels[probe]]
        if len(candidates) > 2:
            candidates = candidates[
                similarity_upper_bounds(bags[probe], [bags[row] for row in candidates])
                >= threshold
            ]
        for candidate in candidates:
            if (
                labels[candidate] != labels[probe]
                and probability_jaccard(bags[probe], bags[candidate]) >= threshold
            ):
                root, node = sorted((labels[probe], labels[candidate]))
                labels[labels == node] = root
                yield [root, node]
