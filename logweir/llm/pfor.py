"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block of `BLOCK` values is stored as little-endian 32-bit words:

    block minimum | width + 256 * exception count | packed values | exceptions

The packed values are the low `width` bits of each value's delta from the block minimum. A delta that needs
more bits also gets an exception word: its position in the low byte, and its remaining high bits above that.
"""

from __future__ import annotations

import numpy as np

from logweir.llm.batches import lengths_to_offsets, concat_ranges

BLOCK = 256
WORD = np.dtype("<u4")
# Each block uses the bit width of whichever of these delta percentiles minimizes its encoded size.
PERCENTILES = (100, 99, 97, 90, 75)

_HEADER_WORDS = 2
_WORD_BITS = 32
_EXCEPTION_BITS = 24
_WORDS_PER_BIT = BLOCK // _WORD_BITS


def encode_blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values`, padding the last block with the last value. Return the words and each block's word count."""
    blocks = np.pad(
        values.astype(WORD, copy=False), (0, -len(values) % BLOCK), "edge"
    ).reshape(-1, BLOCK)
    minima = blocks.min(axis=1)
    deltas = blocks - minima[:, None]
    widths = _choose_widths(deltas)
    high_bits = deltas >> widths[:, None]
    block_indices, positions = np.nonzero(high_bits)
    exception_counts = np.bincount(block_indices, minlength=len(blocks))

    sizes = _HEADER_WORDS + _WORDS_PER_BIT * widths + exception_counts
    starts = lengths_to_offsets(sizes)[:-1]
    words = np.empty(sizes.sum(), WORD)
    words[starts], words[starts + 1] = minima, widths + 256 * exception_counts
    for width in np.unique(widths).tolist():
        has_width = widths == width
        low_bits = deltas[has_width] & np.uint32((1 << width) - 1)
        words[_packed_word_indices(starts[has_width], width)] = _pack(low_bits, width)
    exception_indices = concat_ranges(
        starts + sizes - exception_counts, exception_counts
    )
    words[exception_indices] = high_bits[block_indices, positions] << 8 | positions
    return words, sizes


def decode_blocks(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at offsets `starts` in `words` into a flat array of values."""
    exception_counts, widths = np.divmod(words[starts + 1].astype(np.int64), 256)
    blocks = np.empty((len(starts), BLOCK), WORD)
    for width in np.unique(widths).tolist():
        has_width = widths == width
        blocks[has_width] = _unpack(
            words[_packed_word_indices(starts[has_width], width)], width
        )
    exceptions = words[
        concat_ranges(
            starts + _HEADER_WORDS + _WORDS_PER_BIT * widths, exception_counts
        )
    ]
    block_indices = np.repeat(np.arange(len(starts)), exception_counts)
    blocks[block_indices, exceptions & 0xFF] |= (
        exceptions >> 8 << widths[block_indices].astype(WORD)
    )
    blocks += words[starts][:, None]
    return blocks.ravel()


def _choose_widths(deltas: np.ndarray) -> np.ndarray:
    sorted_deltas = np.sort(deltas, axis=1)
    bit_lengths = np.frexp(
        sorted_deltas[
            :, [(BLOCK - 1) * percentile // 100 for percentile in PERCENTILES]
        ]
    )[1]
    widths = np.maximum(
        bit_lengths, bit_lengths.max(axis=1, keepdims=True) - _EXCEPTION_BITS
    ).astype(WORD)
    sizes = [
        _WORDS_PER_BIT * width
        + np.count_nonzero(sorted_deltas >> width[:, None], axis=1)
        for width in widths.T
    ]
    return widths[np.arange(len(widths)), np.argmin(sizes, axis=0)]


def _packed_word_indices(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + np.arange(
        _HEADER_WORDS, _HEADER_WORDS + _WORDS_PER_BIT * width
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into `width` words, processing the same slot of all groups at once."""
    slots = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T)
    words = np.zeros((width + 1, slots.shape[1]), WORD)
    for slot, values in enumerate(slots):
        word_idx, shift = divmod(slot * width, _WORD_BITS)
        words[word_idx] |= values << shift
        if shift + width > _WORD_BITS:
            words[word_idx + 1] |= values >> _WORD_BITS - shift
    return words[:width].T.reshape(len(blocks), _WORDS_PER_BIT * width)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    if not width:
        return np.zeros((len(packed), BLOCK), WORD)
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    slots = np.empty((_WORD_BITS, words.shape[1]), WORD)
    for slot in range(_WORD_BITS):
        word_idx, shift = divmod(slot * width, _WORD_BITS)
        slots[slot] = words[word_idx] >> shift
        if shift + width > _WORD_BITS:
            slots[slot] |= words[word_idx + 1] << _WORD_BITS - shift
    return slots.T.reshape(-1, BLOCK) & np.uint32((1 << width) - 1)
