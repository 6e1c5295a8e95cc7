"""64-bit hashing of words and shingles (word n-grams), case-insensitive for ASCII letters."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from segmentlab.llm.ragged import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word hashes grouped by text, with the start and stop byte offsets of each word."""

    hashes: Ragged
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        """Split UTF-8 texts on ASCII whitespace."""
        data = texts.values
        is_word_byte = np.concatenate(
            [[False], (data != 32) & ((data < 9) | (data > 13)), [False]]
        )
        is_boundary = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[texts.bounds] = True
        starts = np.flatnonzero(is_boundary & is_word_byte[1:])
        stops = np.flatnonzero(is_boundary & is_word_byte[:-1])
        hashes = _hash_words(data, starts, stops)
        return cls(Ragged(hashes, np.searchsorted(starts, texts.bounds)), starts, stops)

    def runs(self, width: int, min_words: int = 1) -> tuple[Ragged, np.ndarray]:
        """Return each text's ``width``-word shingle hashes and the first word index of each shingle.

        A text with fewer than ``min_words`` words has no shingles. Otherwise, a text shorter than
        ``width`` forms a single shingle.
        """
        sizes = self.hashes.sizes
        hashes = self.hashes.values
        counts = np.where(sizes >= min_words, np.maximum(sizes - width + 1, 1), 0)
        starts = concat_ranges(self.hashes.bounds[:-1], counts)
        stops = starts + np.repeat(np.minimum(sizes, width), counts)
        prefix_hashes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_GOLDEN_GAMMA, len(hashes)), out=prefix_hashes[1:])
        inverse_powers = _powers(pow(_GOLDEN_GAMMA, -1, 1 << 64), len(hashes))[starts]
        values = mix64((prefix_hashes[stops] - prefix_hashes[starts]) * inverse_powers)
        return Ragged.from_sizes(values, counts), starts


def build_shingle_sets(texts: Ragged, width: int, min_words: int = 1) -> Ragged:
    """Return each text's distinct ``width``-word shingle hashes in ascending order."""
    shingles, _ = Words.of(texts).runs(width, min_words)
    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Ragged(
        shingles.values[unique_indices],
        np.searchsorted(unique_indices, shingles.bounds),
    )


def as_ratio(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that comparisons at the threshold are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether sets with the given sizes and overlap meet the Jaccard similarity threshold."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each 8-byte chunk with its distance from the end of the word, then sum per word."""
    lowercase = np.zeros(len(data) + 8, np.uint8)
    lowercase[:-8] = data + ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)
    chunk_view = np.ndarray(len(data), "<u8", lowercase, strides=1)
    chunk_counts = (stops - starts + 7) >> 3
    offsets = concat_ranges(starts, chunk_counts, 8)
    remaining_bytes = (np.repeat(stops, chunk_counts) - offsets).view(np.uint64)
    chunks = chunk_view[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.cumsum(mix64(chunks + remaining_bytes * _GOLDEN_GAMMA))[
        np.cumsum(chunk_counts) - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
