"""Simple-8b encoding of token ids: each word has a 4-bit selector and 60 bits of equal-width slots.

Ids are encoded in word-aligned blocks, so any range can be decoded without the preceding blocks.
Negative or very large ids, such as mask labels, are replaced by ESCAPE and stored separately.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_IDS = 1024
ESCAPE = (1 << 20) - 1

# Slots per word, indexed by selector. The first two use zero-bit slots to encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // SLOTS


@dataclass(frozen=True)
class PackedIds:
    """Encoded ids, with the start offset of each block in ``words`` and in ``escapes``."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
        start_block = start // BLOCK_IDS
        stop_block = -(-stop // BLOCK_IDS)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[stop_block]
        ]
        selectors = (words >> 60) & 15
        counts = SLOTS[selectors]
        word_starts = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), np.int64)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            payload = words[word_indices]
            targets = word_starts[word_indices]
            bits = BITS[selector]
            for slot in range(SLOTS[selector]):
                ids[targets + slot] = (payload >> (slot * bits)) & ((1 << bits) - 1)
        ids[ids == ESCAPE] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[stop_block]
        ]
        return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids, greedily packing as many as possible into each word."""
    escape_indices = np.flatnonzero((ids < 0) | (ids >= ESCAPE))
    values = ids.astype(np.int32)
    values[escape_indices] = ESCAPE
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    best_selectors = _best_selectors(values)
    word_starts = _find_word_starts(best_selectors, block_bounds)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.int64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        payload = words[word_indices]
        sources = word_starts[word_indices]
        for slot in range(SLOTS[selector]):
            payload |= values[sources + slot].astype(np.int64) << (
                slot * BITS[selector]
            )
        words[word_indices] = payload
    offsets = np.searchsorted(word_starts, block_bounds), np.searchsorted(
        escape_indices, block_bounds
    )
    return PackedIds(*offsets, words, ids[escape_indices].astype(np.int64))


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values within the block."""
    sentinel_width = 255
    widths = np.full(
        (-(-len(values) // BLOCK_IDS), BLOCK_IDS), sentinel_width, np.uint8
    )
    widths.reshape(-1)[: len(values)] = np.frexp(values.astype(np.float32))[1]
    best_selectors = np.full(widths.shape, len(SLOTS) - 1, np.uint8)
    for selector in range(len(SLOTS) - 2, -1, -1):
        extra_slots = SLOTS[selector] - SLOTS[selector + 1]
        widths = np.maximum(widths[:, :-extra_slots], widths[:, extra_slots:])
        fits = widths <= int(BITS[selector])
        if not fits.any():
            break
        best_selectors[:, : fits.shape[1]] -= fits
    return best_selectors.reshape(-1)[: len(values)]


def _find_word_starts(
    best_selectors: np.ndarray, block_bounds: np.ndarray
) -> np.ndarray:
    """Find the index of each word's first value, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[best_selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
