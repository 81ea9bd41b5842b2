"""Compressed bitmaps that mark which lines of a text to keep.

A bitmap ends at the last dropped line; all later lines are kept. Its first byte identifies the encoding, whichever
is shorter: run-length encoding, with alternating kept and dropped runs as LEB128 varints, or one bit per line.
"""

import numpy as np

from tallyworks.llm.tasks import concat_ranges, run_starts

RUN_LENGTHS, PLAIN_BITS = b"R", b"B"


def to_bitmap(dropped: np.ndarray) -> bytes:
    """Encode a bitmap that keeps everything except the zero-based ``dropped`` positions."""
    keep_mask = np.ones(dropped.max(initial=-1) + 1, bool)
    keep_mask[dropped] = False
    transitions = run_starts(np.append(True, keep_mask))[1:] - 1
    run_lengths = np.diff(transitions, prepend=0, append=len(keep_mask))
    return min(
        RUN_LENGTHS + _encode_varints(run_lengths),
        PLAIN_BITS + (~np.packbits(~keep_mask)).tobytes(),
        key=len,
    )


def from_bitmap(bitmap: bytes, count: int) -> np.ndarray:
    """Decode a bitmap into a boolean mask of length ``count`` that is true at kept positions."""
    payload = np.frombuffer(bitmap, np.uint8, offset=1)
    if bitmap.startswith(PLAIN_BITS):
        decoded = np.unpackbits(payload).view(bool)
    else:
        run_lengths = _decode_varints(payload)
        decoded = (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    keep_mask = np.ones(count, bool)
    keep_mask[: len(decoded)] = decoded[:count]
    return keep_mask


def _encode_varints(numbers: np.ndarray) -> bytes:
    shifted = numbers[:, None] >> np.arange(0, 35, 7)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    return (
        ((shifted & 0x7F) | (shifted > 0x7F) << 7)[byte_mask].astype(np.uint8).tobytes()
    )


def _decode_varints(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data <= 0x7F) + 1
    sizes = np.diff(ends, prepend=0)
    return np.add.reduceat(
        (data & 0x7F).astype(np.int64)
        << 7 * concat_ranges(np.zeros_like(sizes), sizes),
        ends - sizes,
    )
