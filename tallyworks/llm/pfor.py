"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values is stored as a sequence of little-endian 32-bit words:

- its minimum, which is subtracted from every value;
- its bit width, plus 256 times its number of exceptions;
- the low ``width`` bits of all values, in ``4 * width`` words;
- one word per exception (a value too large for the width): its position, plus 128 times its high bits.
"""

import math

import numpy as np

from tallyworks.llm.tasks import lengths_to_offsets, concat_ranges

POSITION_BITS = 7
BLOCK = 1 << POSITION_BITS
HEADER_WORDS = 2
# Leaves at most three exceptions per block, which cost less than the four words for an extra bit of width.
WIDTH_PERCENTILE = 0.97


def pack_blocks(
    values: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the words and block offsets. The last block is padded with the last value."""
    blocks = np.concatenate([values, values[-1:].repeat(-len(values) % BLOCK)]).reshape(
        -1, BLOCK
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimums = sorted_blocks[:, 0]
    percentile_bits, max_bits = (
        _bit_length(sorted_blocks[:, rank] - minimums)
        for rank in (math.ceil(percentile * BLOCK) - 1, -1)
    )
    widths = np.maximum(percentile_bits, max_bits - (32 - POSITION_BITS))
    deltas = blocks - minimums[:, None]
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    exception_blocks, positions = np.divmod(np.flatnonzero(deltas > masks), BLOCK)
    exception_counts = np.bincount(exception_blocks, minlength=len(blocks))

    offsets = lengths_to_offsets(
        HEADER_WORDS + widths * (BLOCK // 32) + exception_counts
    )
    words = np.empty(offsets[-1], "<u4")
    starts = offsets[:-1]
    words[starts], words[starts + 1] = minimums, widths | exception_counts << 8
    high_bits = deltas[exception_blocks, positions] >> widths[exception_blocks]
    words[concat_ranges(offsets[1:] - exception_counts, exception_counts)] = (
        positions | high_bits << POSITION_BITS
    )
    deltas &= masks
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        words[_packed_word_indices(starts[has_width], width)] = _pack_bits(
            deltas[has_width], width
        )
    return words, offsets


def unpack_blocks(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks delimited by ``offsets``, including any padding."""
    starts = offsets[:-1]
    exception_counts, widths = np.divmod(words[starts + 1].astype(np.int64), 256)
    deltas = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        deltas[has_width] = _unpack_bits(
            words[_packed_word_indices(starts[has_width], width)], width
        )
    exception_blocks = np.repeat(np.arange(len(starts)), exception_counts)
    high_bits, positions = np.divmod(
        words[concat_ranges(offsets[1:] - exception_counts, exception_counts)], BLOCK
    )
    deltas[exception_blocks, positions] |= high_bits << widths[exception_blocks].astype(
        np.uint32
    )
    return (deltas + words[starts, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _packed_word_indices(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + (HEADER_WORDS + np.arange(width * BLOCK // 32))


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` words. Groups share a layout, so shifts are vectorized per lane."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), np.uint32)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return words.T.reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    lanes &= (1 << width) - 1
    return lanes.T.reshape(-1, BLOCK)
