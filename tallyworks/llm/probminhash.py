"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyworks.llm.tasks import lengths_to_offsets, splitmix64
from tallyworks.llm.words import hash_ngrams

TAG_BITS = 16


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with weights normalized to sum to 1."""

    shingles: np.ndarray
    weights: np.ndarray


def weighted_shingles(text: str, size: int) -> ShingleBag:
    """Return shingles of ``size`` lowercased words, weighted by 1 + ln(count). A shorter text yields one shingle.

    Log scaling prevents a frequently repeated line from dominating the rest of the text.
    """
    words = text.lower().encode().split()
    shingles, counts = np.unique(
        hash_ngrams(words, max(min(size, len(words)), 1)), return_counts=True
    )
    weights = 1 + np.log(counts)
    return ShingleBag(shingles, weights / weights.sum())


def compute_signatures(bags: Sequence[ShingleBag], num_registers: int) -> np.ndarray:
    """Return the 16-bit tag of the earliest-arriving shingle for each bag and register.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, and each
    arrival is assigned to a random register. A process stops once its time exceeds every register value in its
    bag, which for most shingles of a long text happens at the first arrival. The probability that two bags match
    in a register equals their probability Jaccard similarity. All bags must be non-empty.
    """
    shingles, weights = map(np.concatenate, zip(*bags))
    bag_ids = np.arange(len(bags)).repeat([len(bag.shingles) for bag in bags])
    # Positive doubles sort in the same order as their bit patterns, so the tag can be stored in a time's low bits.
    earliest = np.full((len(bags), num_registers), np.iinfo(np.uint64).max, np.uint64)
    last_times = np.zeros(len(shingles))
    num_arrivals = 0
    while len(shingles):
        arrival_indices = (
            num_arrivals + 1 + np.arange(num_arrivals // 2 + 1, dtype=np.uint64)
        )
        draws = splitmix64(
            shingles + arrival_indices[:, None] * np.uint64(0x9E3779B97F4A7C15)
        )
        times = (
            last_times
            - np.log(((draws >> 32).view(np.int64) + 0.5) / 2**32).cumsum(axis=0)
            / weights
        )
        register_indices = bag_ids * num_registers + (
            (draws & 0xFFFFFFFF) * num_registers >> 32
        ).view(np.int64)
        tagged_times = (
            times.view(np.uint64) >> TAG_BITS << TAG_BITS | shingles >> 64 - TAG_BITS
        )
        np.minimum.at(earliest.ravel(), register_indices.ravel(), tagged_times.ravel())
        active = np.flatnonzero(tagged_times[-1] < earliest.max(axis=1)[bag_ids])
        shingles, weights, bag_ids, last_times = (
            column[active] for column in (shingles, weights, bag_ids, times[-1])
        )
        num_arrivals += len(arrival_indices)
    return earliest.astype(np.uint16)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Return the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).

    This equals the standard Jaccard similarity when no shingle repeats (Moulton and Jiang, 2018). After sorting
    by x / y, the maximum is the y term before i and the x term after it.
    """
    indices, is_shared = _search_sorted(right.shingles, left.shingles)
    x = left.weights[indices[is_shared]]
    y = right.weights[is_shared]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))


def similarity_upper_bounds(
    bag: ShingleBag, candidates: Sequence[ShingleBag]
) -> np.ndarray:
    """Return an upper bound on ``probability_jaccard`` with each candidate, based on each side's shared weight."""
    shingles, weights = map(np.concatenate, zip(*candidates))
    indices, is_shared = _search_sorted(shingles, bag.shingles)
    starts = lengths_to_offsets([len(candidate.shingles) for candidate in candidates])[
        :-1
    ]
    left_overlap, right_overlap = (
        np.add.reduceat(side * is_shared, starts)
        for side in (bag.weights[indices], weights)
    )
    return (
        left_overlap
        * right_overlap
        / np.maximum(
            left_overlap + right_overlap - left_overlap * right_overlap,
            np.finfo(float).tiny,
        )
    )


def _search_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values[:-1], values)
    return indices, sorted_values[indices] == values
