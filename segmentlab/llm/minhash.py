"""Near-duplicate paragraph detection with MinHash LSH and exact verification of candidates."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from segmentlab.llm.components import merge_components
from segmentlab.llm.ragged import Ragged, to_list_array, to_struct_array
from segmentlab.llm.shingles import mix64, meets_jaccard_threshold

MAX_HASHES = 128

# Number of permuted values computed at a time, sized to fit in the CPU cache.
_BLOCK_VALUES = 1 << 17


def tune_bands(threshold: float, recall: float) -> tuple[int, int]:
    """Return the band count and rows per band that achieve ``recall`` for pairs at ``threshold``.

    Longer bands give fewer false positives, so this picks the longest that MAX_HASHES allows.
    """
    for rows in range(MAX_HASHES, 0, -1):
        for bands in range(1, MAX_HASHES // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{MAX_HASHES} hashes cannot give a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class BandMatcher:
    """Matches paragraphs that collide in an LSH band and pass an exact Jaccard similarity check."""

    threshold: Fraction
    width: int
    min_words: int
    bands: int
    rows: int

    def units(self, texts: Ragged) -> Ragged:
        """Split texts into paragraphs, keeping each trailing newline."""
        line_ends = np.flatnonzero(texts.values == ord("\n")) + 1
        return Ragged(texts.values, np.union1d(texts.bounds, line_ends))

    def routes(self, sets: Ragged) -> pa.Array:
        """Return each set's band keys. A candidate match must share at least one."""
        offsets = np.arange(len(sets) + 1)
        keys = Ragged(self.band_keys(sets).ravel(), offsets * self.bands).to_lists()
        return to_list_array(
            offsets, to_struct_array(needed=np.ones(len(sets), np.int64), keys=keys)
        )

    def link(self, sets: Ragged, labels: np.ndarray) -> None:
        """Merge the component labels of sets that collide and meet the similarity threshold.

        Candidates are checked in growing batches, so that once a set joins a cluster it can skip
        that cluster's remaining members.
        """
        keys = self.band_keys(sets).T.copy()
        for i in range(1, len(sets)):
            shingles, batch_size = sets[i], 4
            candidates = np.flatnonzero((keys[:, :i] == keys[:, i, None]).any(axis=0))
            while len(candidates := candidates[labels[candidates] != labels[i]]):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 4
                batch_sets = sets.take(batch)
                is_shared = (
                    shingles.take(
                        np.searchsorted(shingles, batch_sets.values), mode="clip"
                    )
                    == batch_sets.values
                )
                overlap = Ragged(is_shared, batch_sets.bounds).sums()
                matches = batch[
                    meets_jaccard_threshold(
                        overlap, len(shingles), batch_sets.sizes, self.threshold
                    )
                ]
                merge_components(labels, matches, np.full_like(matches, i))

    def band_keys(self, sets: Ragged) -> np.ndarray:
        """Hash each band of each set's MinHash signature. The sets must be non-empty."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))[
            :, None
        ]
        multipliers = seeds.astype(np.uint32) | 1
        tokens = sets.values.astype(np.uint32)
        signatures = np.empty((len(seeds), len(sets)), np.uint32)
        block_size = math.ceil(_BLOCK_VALUES / max(len(tokens), 1))
        for start in range(0, len(seeds), block_size):
            block = slice(start, start + block_size)
            signatures[block] = np.minimum.reduceat(
                multipliers[block] * tokens, sets.bounds[:-1], axis=1
            )
        return (
            mix64(signatures + seeds)
            .reshape(self.bands, self.rows, len(sets))
            .sum(axis=1)
            .T
        )
