"""Synthetic documents and pure-Python reference implementations of the corpus operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from hypothesis import strategies as st

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    "document",
    "key",
    "size",
    "node",
    "group",
    "spans",
    "position",
    "_cell",
    "a.b",
    "c`d",
]

# Fragments that exercise tokenizer splitting, normalisation and special-token handling.
_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u1680\u2003\u3000.,!#'aJ1éΣİ\u030c\u0338🙂日",
    *["'s", "'ll", "the", " Hello", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "..."],
]
EDGE_CASE_TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(_FRAGMENTS)).map("".join), max_size=5
)

_SYLLABLES = {
    "aa": "ta ri mo ka lu ne so pi".split(),
    "bb": "sch ung ei ber ach ö ver keit".split(),
    "cc": "eau é ment oi que ç aux ier".split(),
}


def generate_text(seed, n_words: int, lang: str = "aa") -> str:
    """Generate a text of ``n_words`` synthetic words."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng.random(), rng.randint(0, 1)
        ).split()
    return " ".join(words)


def build_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in each column, empty and very long texts, ties and duplicates."""
    rows = [
        (1, generate_text(1, 80), "aa", "web"),
        (1, generate_text(1, 80), "aa", "web"),
        (2, generate_text(2, 70), "aa", "web"),
        (2, generate_text(3, 70, "bb"), "bb", "books"),
        (3, None, "aa", "web"),
        (4, "", "aa", "web"),
        (5, " \t\n ", "bb", "books"),
        (6, generate_text(6, 150_000), "aa", "books"),
        (7, "x" * 200_000, "aa", "web"),
        (8, generate_text(8, 60, "bb"), None, None),
        (9, "12 + 30 = 42", "aa", "web"),
        (10, "日本語のテキストです 🙂 İstanbul e\u0301\x00 <|endoftext|>", "cc", "web"),
        (None, generate_text(1, 80), "aa", "web"),
        (None, generate_text(11, 55), "aa", "web"),
        (None, None, None, None),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, width: int) -> set:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(sets: list[set], threshold: float) -> list[tuple[int, int]]:
    min_jaccard = Fraction(str(threshold))
    pairs = combinations([index for index, tokens in enumerate(sets) if tokens], 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= min_jaccard * len(sets[a] | sets[b])
    ]


def label_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def remove_duplicate_passages(texts: list[str], min_words: int) -> list[str]:
    """Deduplicate passages by comparing long paragraphs pairwise, then matching word n-grams."""
    paragraphs = [
        (doc_id, *line.span(), line[0].decode())
        for doc_id, text in enumerate(texts)
        for line in re.finditer(rb"[^\n]*\n?", text.encode())
        if len(line[0].split()) >= min_words
    ]
    edges = find_similar_pairs(
        [get_shingles(paragraph[3], 5) for paragraph in paragraphs], 0.8
    )
    near_duplicate_offsets = [set() for _ in texts]
    for (doc_id, start, stop, _), root in zip(
        paragraphs, label_connected_components(len(paragraphs), edges)
    ):
        if paragraphs[root][0] != doc_id:
            near_duplicate_offsets[doc_id].update(range(start, stop))

    first_seen = {}
    first_seen_intact = {}
    deduplicated = []
    for doc_id, text in enumerate(texts):
        words, removed_offsets = list(re.finditer(rb"\S+", text.encode().lower())), set(
            near_duplicate_offsets[doc_id]
        )
        for window in zip(*(words[shift:] for shift in range(min_words))):
            span = range(window[0].start(), window[-1].end())
            ngram = [match[0] for match in window]
            if near_duplicate_offsets[doc_id].issuperset(span):
                continue
            first_doc_id = first_seen.setdefault(tuple(ngram), doc_id)
            if near_duplicate_offsets[doc_id].isdisjoint(span):
                first_doc_id = first_seen_intact.setdefault(tuple(ngram), doc_id)
            if first_doc_id != doc_id:
                removed_offsets.update(span)
        remaining = bytes(
            byte
            for offset, byte in enumerate(text.encode())
            if offset not in removed_offsets
        )
        deduplicated.append(remaining.decode())
    return deduplicated
