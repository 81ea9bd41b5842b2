"""Find the runs (maximal repetitions) of a sequence by merging its suffixes as in Kruskal's algorithm.

Adjacent suffix array entries form edges, weighted by their longest common prefix (LCP). Merging edges in
descending weight order gives, at each weight, the classes of suffixes that share a prefix of that length. When
a union makes two positions adjacent within their class, their LCP is exactly that weight. If the LCP is at least
their distance, that distance is a period of the span from the first position to the end of the second one's
prefix. It is also the minimal period: a smaller one would imply another position between them. Every run has
one such pair at its start.
"""

from bisect import bisect
from collections.abc import Iterator
from itertools import chain

import numpy as np

from tallyworks.llm.tasks import run_starts

BLOCK_POSITIONS = 1024
SENTINEL_POSITION = 1 << 60


def find_maximal_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return (start, length, period) for each run of at least ``min_length``, sorted by start and period.

    The last symbol must be unique in the sequence.
    """
    # A run's LCP is at least half its length, so edges with a smaller LCP cannot produce a long enough run.
    left, right, lcps = find_lcp_edges(
        symbols, build_suffix_array(symbols), (min_length + 1) // 2
    )
    by_lcp_desc = np.argsort(-lcps, kind="stable")
    classes = SuffixClasses(len(symbols))
    sequence = memoryview(symbols)
    runs = []
    for left_pos, right_pos, lcp in zip(
        *(memoryview(column[by_lcp_desc]) for column in (left, right, lcps))
    ):
        for start, repeat_start in classes.unite(left_pos, right_pos, lcp):
            if (
                sequence[start - 1] != sequence[repeat_start - 1]
                and repeat_start - start + lcp >= min_length
            ):
                runs.append((start, repeat_start - start + lcp, repeat_start - start))
    run_array = np.array(runs, np.int64).reshape(-1, 3)
    return run_array[np.lexsort((run_array[:, 2], run_array[:, 0]))]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes (Larsson and Sadakane, 2007)."""
    order = np.argsort(symbols)
    ranks = np.empty(len(symbols), np.int64)
    slots = np.arange(len(symbols))
    keys = symbols[order]
    depth = 1
    while len(slots):
        starts = run_starts(keys)
        sizes = np.diff(starts, append=len(slots))
        ranks[order[slots]] = slots[starts].repeat(sizes)
        slots = slots[(sizes > 1).repeat(sizes)]
        tied = order[slots]
        keys = ranks[tied] * len(symbols) + ranks[tied + depth]
        by_key = np.argsort(keys)
        order[slots], keys, depth = tied[by_key], keys[by_key], 2 * depth
    return order


def find_lcp_edges(
    symbols: np.ndarray, order: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return adjacent suffixes in ``order`` with an LCP of at least ``min_lcp``, and their LCPs (Kasai et al., 2001)."""
    left, right = order[:-1], order[1:]
    for depth in range(min_lcp):
        matches = symbols[left + depth] == symbols[right + depth]
        left, right = left[matches], right[matches]
    by_position = np.argsort(right)
    left, right, sequence = left[by_position], right[by_position], memoryview(symbols)

    def iter_lcp_lengths() -> Iterator[int]:
        match_end = 0
        for neighbour, position in zip(memoryview(left), memoryview(right)):
            match_end = max(match_end, position + min_lcp)
            while sequence[match_end] == sequence[match_end - position + neighbour]:
                match_end += 1
            yield match_end - position

    return left, right, np.fromiter(iter_lcp_lengths(), np.int64, len(right))


class PositionSet:
    """A sorted set of positions, stored in blocks to limit how many elements an insertion shifts."""

    def __init__(self, position: int) -> None:
        self.blocks = [[position]]
        self.bounds = []
        self.size = 1

    def add(self, position: int) -> tuple[int, int]:
        """Insert a new position and return its predecessor and successor, or -/+ ``SENTINEL_POSITION`` if missing."""
        block_index = bisect(self.bounds, position)
        block = self.blocks[block_index]
        insert_index = bisect(block, position)
        predecessor = block[insert_index - 1] if insert_index else -SENTINEL_POSITION
        if insert_index < len(block):
            successor = block[insert_index]
        else:
            successor = (
                self.bounds[block_index]
                if block_index < len(self.bounds)
                else SENTINEL_POSITION
            )
        block.insert(insert_index, position)
        self.size += 1
        if len(block) > BLOCK_POSITIONS:
            mid = len(block) // 2
            self.blocks[block_index : block_index + 1] = block[:mid], block[mid:]
            self.bounds.insert(block_index, block[mid])
        return predecessor, successor


class SuffixClasses:
    """Union-find with union by size and path halving. Each non-singleton class keeps a sorted set of its positions."""

    def __init__(self, count: int) -> None:
        self.parents = memoryview(np.arange(count))
        self.members: dict[int, PositionSet] = {}

    def find(self, position: int) -> int:
        parents = self.parents
        while (parent := parents[position]) != position:
            parents[position] = parents[parent]
            position = parents[position]
        return position

    def unite(self, one: int, other: int, max_distance: int) -> list[tuple[int, int]]:
        """Merge two classes and return the newly adjacent cross-class pairs at most ``max_distance`` apart."""
        small_root = self.find(one)
        large_root = self.find(other)
        source = self.members.pop(small_root, None)
        target = self.members.pop(large_root, None)
        if source and (not target or source.size > target.size):
            small_root, large_root, source, target = (
                large_root,
                small_root,
                target,
                source,
            )
        self.parents[small_root] = large_root
        self.members[large_root] = target = target or PositionSet(large_root)

        positions = (
            [*chain.from_iterable(source.blocks), SENTINEL_POSITION]
            if source
            else [small_root, SENTINEL_POSITION]
        )
        neighbours = []
        for index, position in enumerate(positions[:-1]):
            predecessor, successor = target.add(position)
            if (
                position - predecessor <= max_distance
                and predecessor != positions[index - 1]
            ):
                neighbours.append((predecessor, position))
            if (
                successor - position <= max_distance
                and successor < positions[index + 1]
            ):
                neighbours.append((position, successor))
        return neighbours
