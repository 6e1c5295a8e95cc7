"""An exact Jaccard self-join of the sets in one task, by dual traversal of a signature tree."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from segmentlab.llm.components import merge_components
from segmentlab.llm.ragged import Ragged
from segmentlab.llm.shingles import meets_jaccard_threshold

LEAF_SETS = 32

# Bit budget for all bitmaps in a tree. Above it, tokens share bits, which only loosens the bounds.
TREE_BITS = 1 << 27

# Parallel arrays of left set indices, right set indices and intersection sizes.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Node:
    """A tree node holding its member sets, the bitwise OR of their bitmaps and their size range.

    ``hidden`` is the maximum collision count of any member, where a collision is a token that maps
    to a bit already set in that member's bitmap.
    """

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    hidden: int
    children: tuple["Node", ...]

    def may_match(self, other: "Node", threshold: Fraction) -> bool:
        """Check whether the upper bound on overlap between the nodes' sets could meet the threshold."""
        shared_bits = int(np.bitwise_count(self.bitmap & other.bitmap).sum())
        max_overlap = min(
            shared_bits + min(self.hidden, other.hidden), self.largest, other.largest
        )
        sizes = max(self.smallest, max_overlap), max(other.smallest, max_overlap)
        return meets_jaccard_threshold(max_overlap, *sizes, threshold)


class SignatureTree:
    """A binary tree over non-empty, sorted token sets that groups sets of similar size."""

    def __init__(self, sets: Ragged):
        self.sets, self.sizes = sets, sets.sizes
        self.bitmaps, self.hidden = _build_bitmaps(sets)
        self.root = self._build(np.lexsort((sets.values[sets.bounds[:-1]], self.sizes)))

    def link(self, threshold: Fraction, labels: np.ndarray) -> None:
        """Merge the component labels of similar sets, skipping nodes already in one component."""
        for left_ids, right_ids, _ in self.pairs(threshold, labels):
            merge_components(labels, left_ids, right_ids)

    def pairs(self, threshold: Fraction, labels: np.ndarray) -> Iterator[Pairs]:
        """For each pair of leaves, yield the similar sets whose labels differ at comparison time."""
        stack = [(self.root, self.root)]
        while stack:
            node, other = stack.pop()
            label = labels[node.members[0]]
            same_component = (labels[node.members] == label).all() and (
                labels[other.members] == label
            ).all()
            if same_component or not node.may_match(other, threshold):
                continue
            if len(node.members) < len(other.members):
                node, other = other, node
            if not node.children:
                yield self._match_leaves(node, other, threshold, labels)
            elif node is other:
                left, right = node.children
                stack += [(left, right), (right, right), (left, left)]
            else:
                stack += [(child, other) for child in node.children]

    def _build(self, members: np.ndarray) -> Node:
        if len(members) <= LEAF_SETS:
            children = ()
            bitmap = np.bitwise_or.reduce(self.bitmaps[members])
        else:
            children = tuple(map(self._build, np.array_split(members, 2)))
            bitmap = children[0].bitmap | children[1].bitmap
        min_size, max_size = self.sizes[members[[0, -1]]].tolist()
        return Node(
            members,
            bitmap,
            min_size,
            max_size,
            int(self.hidden[members].max()),
            children,
        )

    def _match_leaves(
        self, one: Node, other: Node, threshold: Fraction, labels: np.ndarray
    ) -> Pairs:
        labels_differ = labels[one.members, None] != labels[other.members]
        rows, columns = np.nonzero(
            np.triu(labels_differ) if one is other else labels_differ
        )
        a, b = one.members[rows], other.members[columns]
        overlap = np.minimum(self.hidden[a], self.hidden[b])
        is_upper_bound = overlap > 0
        for start in range(0, len(a), len(self.sets)):
            chunk = slice(start, start + len(self.sets))
            shared_bits = self.bitmaps[a[chunk]] & self.bitmaps[b[chunk]]
            overlap[chunk] += np.bitwise_count(shared_bits).sum(axis=1, dtype=np.int64)
        sizes = self.sizes[a], self.sizes[b]
        for pair in np.flatnonzero(
            is_upper_bound & meets_jaccard_threshold(overlap, *sizes, threshold)
        ):
            intersection = np.intersect1d(
                self.sets[a[pair]], self.sets[b[pair]], assume_unique=True
            )
            overlap[pair] = len(intersection)
        is_match = meets_jaccard_threshold(overlap, *sizes, threshold)
        return a[is_match], b[is_match], overlap[is_match]


def _build_bitmaps(sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap and collision count. Tokens unique to one set need no bit."""
    _, token_indices, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared_ranks = np.cumsum(frequencies > 1)
    n_words = 1 + min(int(shared_ranks[-1]), TREE_BITS // len(sets)) // 64
    is_shared = frequencies[token_indices] > 1
    set_ids = sets.owners()[is_shared]
    bits = shared_ranks[token_indices[is_shared]] % (64 * n_words)
    bitmaps = np.zeros((len(sets), n_words), np.uint64)
    np.bitwise_or.at(
        bitmaps, (set_ids, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    bit_counts = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    return bitmaps, np.bincount(set_ids, minlength=len(sets)) - bit_counts
