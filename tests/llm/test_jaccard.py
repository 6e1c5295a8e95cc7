import random
from fractions import Fraction

import numpy as np
import pytest

from segmentlab.llm import neighbourhoods, signature_tree
from segmentlab.llm.jaccard import (
    TreeMatcher,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from segmentlab.llm.ragged import Ragged
from segmentlab.llm.shingles import mix64
from segmentlab.llm.signature_tree import SignatureTree
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_text,
    get_shingles,
    find_similar_pairs,
    label_connected_components,
)


def to_ragged(sets):
    rows = [np.sort(mix64(np.array(list(tokens), np.uint64))) for tokens in sets]
    return Ragged.from_rows(rows, np.uint64)


def check_against_all_pairs(documents, texts, threshold, width):
    rows = (
        jaccard_components(documents(*texts), threshold, width)
        .orderBy("doc_id")
        .collect()
    )
    sets = [get_shingles(text, width) for text in texts]
    expected = label_connected_components(
        len(sets), find_similar_pairs(sets, threshold)
    )
    assert 1 < len(set(expected)) < len(texts)
    assert [row.component_id for row in rows] == expected
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


@pytest.mark.parametrize("tree_bits", [signature_tree.TREE_BITS, 1])
def test_tree_matches_brute_force_despite_bitmap_collisions(monkeypatch, tree_bits):
    monkeypatch.setattr(signature_tree, "TREE_BITS", tree_bits)
    rng = random.Random(1)
    bases = [rng.sample(range(3000), rng.randint(8, 90)) for _ in range(25)]
    sets = [
        {*rng.sample(base, len(base) - rng.randint(0, 6)), rng.randrange(3000)}
        for base in rng.choices(bases, k=400)
    ]
    labels = np.arange(len(sets))
    SignatureTree(to_ragged(sets)).link(Fraction(9, 10), labels)
    assert labels.tolist() == label_connected_components(
        len(sets), find_similar_pairs(sets, 0.9)
    )


def test_nodes_are_pruned_by_bitmap_and_size():
    def children_may_match(tokens_a, tokens_b):
        left, right = SignatureTree(
            to_ragged([tokens_a] * 32 + [tokens_b] * 32)
        ).root.children
        return left.may_match(right, Fraction(4, 5))

    assert children_may_match(range(40), range(50))
    assert not children_may_match(range(39), range(50))
    assert not children_may_match(range(49), range(10, 60))


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_sets_at_threshold_share_required_blocking_keys(threshold):
    for union_size in range(1, 400):
        overlap = -(-union_size * threshold.numerator // threshold.denominator)
        for n_left_only in {0, (union_size - overlap) // 2}:
            sets = to_ragged(
                [range(overlap + n_left_only), range(n_left_only, union_size)]
            )
            left_routes, right_routes = (
                TreeMatcher(threshold, 5).routes(sets).to_pylist()
            )
            assert any(
                len({*a["keys"]} & {*b["keys"]}) >= max(a["needed"], b["needed"], 1)
                for a in left_routes
                for b in right_routes
            )


@pytest.mark.parametrize("threshold, width", [(0.9, 3), (0.8, 5)])
def test_components_match_brute_force(documents, threshold, width):
    bases = [
        generate_text(seed, size)
        for seed, size in enumerate([2, 4, 12, 30, 60, 100, 170, 300])
    ]
    texts = [
        apply_random_edits(base, seed, seed % 3)
        for base in bases[2:]
        for seed in range(25)
    ]
    texts += [
        *bases,
        bases[0].upper(),
        bases[5].replace(" ", "\t\n"),
        f"{bases[6]} {bases[7]}",
    ]
    check_against_all_pairs(documents, texts, threshold, width)


def test_chunking_large_near_duplicate_group_preserves_components(
    documents, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "CHUNK_WEIGHT", 6000)
    variants = [
        apply_random_edits(generate_text(0, 120), seed, 1 + seed % 9)
        for seed in range(150)
    ]
    near_duplicates = [f"{text} more" for text in variants[::4]]
    check_against_all_pairs(
        documents, [*variants, *near_duplicates, *[variants[0]] * 100], 0.9, 3
    )


def test_edges_are_unique_and_duplicates_link_only_to_first_occurrence(
    documents, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "CHUNK_WEIGHT", 6000)
    texts = sorted(
        {
            apply_random_edits(generate_text(seed % 2, 120), seed, 1 + seed % 3)
            for seed in range(90)
        }
    )
    sets = [get_shingles(text, 5) for text in texts]
    pairs = find_similar_pairs(sets, 0.8)
    expected = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    edges = jaccard_links(documents(*texts, texts[3].upper(), None, None)).collect()
    assert len(pairs) > 100 and sorted(edges) == sorted([*expected, (3, len(texts), 1)])


def test_similarity_threshold_is_inclusive(documents):
    words = generate_text(5, 12).split()
    texts = [" ".join(words[:count]) for count in (12, 11, 9)]
    rows = jaccard_components(documents(*texts), 0.9, 3).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == [
        (10, 0),
        (9, 0),
        (7, 2),
    ]


def test_edge_case_documents(odd_docs):
    result = jaccard_components(odd_docs.withColumn("kept", odd_docs.lang))
    rows = result.collect()
    assert len(rows) == 15 and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    actual = {(row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows}
    assert actual >= {(1, 76, 1, True), (None, 76, 1, False), (None, 51, None, True)}
    assert actual >= {(6, 149_996, 6, True), (7, 1, 7, True)}
    assert actual >= {
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (None, 0, None, True),
    }


def test_empty_table(no_docs):
    assert (
        jaccard_components(no_docs).count()
        == drop_near_duplicates(no_docs).count()
        == 0
    )
