"""Build Burrows-Wheeler transforms (BWTs) of small shards of strings and merge them by interleave refinement.

A collection is a single array of symbols in which each string is 0-terminated. Suffixes are sorted once, within a
shard that fits in the CPU cache. The merge (Holt and McMillan, 2014) reads only the transforms. It also computes
longest common prefix (LCP) lengths and skips rows that are already resolved (Egidi and Manzini, 2017).
"""

import numpy as np

from tallyworks.llm.tasks import lengths_to_offsets, slices_by_size

# Below 2^15, so that three ranks and a position fit in one 64-bit sort key.
SHARD_SYMBOLS = 32_000


def find_repeated_intervals(
    symbols: np.ndarray, length: int, shard_symbols: int = SHARD_SYMBOLS
) -> tuple[np.ndarray, np.ndarray]:
    """Return all suffixes in merged order, and the start of each interval with a common prefix of ``length`` symbols."""
    offsets = np.append(0, np.flatnonzero(symbols == 0) + 1)
    transforms, suffixes = [], []
    for shard_slice in slices_by_size(offsets, shard_symbols):
        shard = symbols[offsets[shard_slice.start] : offsets[shard_slice.stop]]
        suffix_array = build_shard_suffix_array(shard)
        transforms.append(shard[suffix_array - 1])
        suffixes.append(suffix_array + offsets[shard_slice.start])
    interleave, lcp = merge_transforms(transforms, length)
    return np.concatenate(suffixes)[interleave], np.flatnonzero(lcp < length)


def build_shard_suffix_array(shard: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by generalised prefix doubling. Equal suffixes keep the order of their strings."""
    positions = np.arange(len(shard))
    terminators = np.flatnonzero(shard == 0)
    lengths = np.diff(terminators, prepend=-1)
    string_ends = np.repeat(terminators, lengths)
    position_bits = len(shard).bit_length()
    ranks, prefix_length = shard.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= ranks.take(np.minimum(positions + i * prefix_length, string_ends))
        keys = np.sort(keys << position_bits | positions)
        order = keys & ((1 << position_bits) - 1)
        prefix_length *= ranks_per_key
        if prefix_length >= lengths.max():
            return order
        keys >>= position_bits
        ranks[order] = lengths_to_offsets(keys[1:] != keys[:-1])


def merge_transforms(
    transforms: list[np.ndarray], max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave that sorts all rows by their first ``max_depth`` symbols, and the LCP array.

    Rows are numbered consecutively across the transforms. ``lcp[i]`` is the length of the prefix that the suffix
    in merged slot ``i`` shares with the previous one, capped at ``max_depth``. Each pass sorts by one more symbol:
    it reads the transforms in the current interleave and stably sorts their rows by symbol. Adjacent rows that
    came from different blocks differ at that depth and start a new block; a singleton block is resolved.
    """
    bwt = np.concatenate(transforms)
    bwt = bwt.astype(np.min_scalar_type(bwt.max()))
    offsets = lengths_to_offsets(list(map(len, transforms)))
    inverse_lf = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(offsets, transforms)
        ]
    )
    lf_mapping = _invert_permutation(inverse_lf)

    first_symbols = bwt[inverse_lf]
    rows = np.argsort(first_symbols, kind="stable")
    first_symbols = first_symbols[rows]
    is_boundary = (first_symbols == 0) | (first_symbols != np.roll(first_symbols, 1))
    slots = np.arange(len(rows))
    interleave = np.empty_like(rows)
    lcp = np.where(is_boundary, 0, np.int16(max_depth))

    # Track only the unresolved part of the interleave: its slots, their rows, and which of them start a block.
    for depth in range(1, max_depth):
        block_ids = is_boundary.cumsum(dtype=np.int32)
        is_singleton = is_boundary & np.append(is_boundary[1:], True)
        resolved = np.flatnonzero(is_singleton)
        unresolved = np.flatnonzero(~is_singleton)
        interleave[slots.take(resolved)] = resolved_rows = rows.take(resolved)
        # Rows that LF-map to a resolved row sort first, as if they began a string, and are dropped.
        bwt[inverse_lf.take(resolved_rows)] = 0
        order = np.argsort(bwt.take(rows), kind="stable")[len(resolved_rows) :]
        slots = slots.take(unresolved)
        is_boundary = is_boundary.take(unresolved)
        rows = lf_mapping.take(rows.take(order))
        if not len(rows):
            break
        source_blocks = block_ids.take(order)
        new_boundaries = (
            np.flatnonzero((source_blocks[1:] != source_blocks[:-1]) & ~is_boundary[1:])
            + 1
        )
        is_boundary[new_boundaries], lcp[slots.take(new_boundaries)] = True, depth
    interleave[slots] = rows
    return interleave, lcp


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
