"""Split texts into fragments so that identical byte windows always fall in fragments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the smallest hash among its short substrings.
Adjacent windows usually share an anchor, and a fragment is a run of such windows.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyworks.llm.tasks import concat_ranges, run_starts, splitmix64

# Small enough to fit in the CPU cache, which also bounds memory use for a text of any length.
WINDOWS_PER_BATCH = 1 << 15
NO_ANCHOR = np.iinfo(np.uint64).max


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's anchor, starting byte offset and window count."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    def where(self, mask: np.ndarray) -> "Fragments":
        return self._make(column[mask] for column in self)


def max_fragment_windows(length: int) -> int:
    """Return the maximum number of windows in a fragment, which equals the number of candidate anchors per window."""
    return length * 3 // 5 + 1


def max_fragment_bytes(length: int) -> int:
    return max_fragment_windows(length) + length - 1


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Fragments:
    """Return fragments that cover each window of ``length`` bytes exactly once, excluding windows that cross ``offsets``."""
    batches = [
        Fragments(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    ]
    for batch_start in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        segment = data[batch_start : batch_start + WINDOWS_PER_BATCH + length - 1]
        anchors = _compute_anchors(segment, length)
        boundaries = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [batch_start + 1, batch_start + len(segment)]
                    )
                )
            ]
            - batch_start
        )
        anchors[
            (boundaries[:, None] - np.arange(1, length)).clip(0, len(anchors) - 1)
        ] = NO_ANCHOR
        starts = run_starts(anchors)
        runs = Fragments(
            anchors[starts], batch_start + starts, np.diff(starts, append=len(anchors))
        )
        batches.append(runs.where(runs.anchors != NO_ANCHOR))
    anchors, starts, windows = map(np.concatenate, zip(*batches))

    # Split long runs, because periodic text can keep the same anchor indefinitely.
    max_windows = max_fragment_windows(length)
    split_counts = -(-windows // max_windows)
    split_offsets = max_windows * concat_ranges(
        np.zeros_like(split_counts), split_counts
    )
    windows = np.minimum(windows.repeat(split_counts) - split_offsets, max_windows)
    return Fragments(
        splitmix64(anchors).repeat(split_counts),
        starts.repeat(split_counts) + split_offsets,
        windows,
    )


def fragment_bytes(
    data: np.ndarray, starts: np.ndarray, windows: np.ndarray, length: int
) -> np.ndarray:
    """Return one zero-padded row of bytes per fragment."""
    width = max_fragment_bytes(length)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(1 - length, max_fragment_windows(length)) < windows[:, None]
    return rows


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``size`` bytes."""
    words64 = np.ndarray(
        len(data), "<u8", np.pad(data, (0, 7)), strides=(1,)
    ) << 8 * max(8 - size, 0)
    hashes = np.zeros(len(data) - size + 1, np.uint64)
    for start in (*range(0, size - 8, 8), max(size - 8, 0)):
        hashes ^= hashes >> 31
        hashes += words64[start : start + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _compute_anchors(segment: np.ndarray, length: int) -> np.ndarray:
    num_candidates = max_fragment_windows(length)
    covered = 1
    min_hashes = substring_hashes(segment, length - num_candidates + 1) >> 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes
