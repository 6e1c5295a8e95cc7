import struct
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from segmentlab.llm.fingerprints import (
    align_documents,
    anchors,
    format_anchors,
    anchor_similarity,
    with_anchors,
)
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_text
from tests.support.plans import physical_plan


def chained_hash(values):
    """Reproduce Spark's xxhash64 for a sequence of strings or 64-bit integers."""
    state = 42
    for value in values:
        encoded = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        state = xxhash.xxh64_intdigest(encoded, state)
    return state - (state >> 63 << 64)


def closed_syncmers(text, k, s):
    word_hashes = [chained_hash([word]) for word in text.lower().split()]
    syncmers = []
    for start in range(len(word_hashes) - k + 1):
        kmer = word_hashes[start : start + k]
        smer_hashes = (
            kmer
            if s == 1
            else [chained_hash(kmer[i : i + s]) for i in range(k - s + 1)]
        )
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            syncmers.append((start, chained_hash(kmer)))
    return syncmers or [(0, chained_hash(word_hashes))]


@pytest.mark.parametrize("k, s", [(5, 1), (9, 3)])
def test_anchors_match_closed_syncmers(documents, k, s):
    texts = [
        *(generate_text(size, size, "bb") for size in [*range(1, 20), 2000]),
        "La la\tLA la\nla " * 4,
    ]
    rows = with_anchors(documents(*texts), k, s).collect()
    assert [row.anchors for row in rows] == [
        closed_syncmers(text, k, s) for text in texts
    ]
    positions = [anchor.position for anchor in rows[-2].anchors]
    assert max(b - a for a, b in pairwise(positions)) <= k - s
    assert len(positions) / 2000 == pytest.approx(2 / (k - s + 1), abs=0.03)


def test_anchor_similarity_reflects_text_overlap(table):
    text = generate_text(1, 1200)
    unrelated = generate_text(2, 1200)
    edited = " ".join(text.split()[:900] + unrelated.split()[:300])
    pairs = [
        (text, text.upper()),
        (text, edited),
        (text, unrelated),
        (None, " "),
        ("a", None),
    ]
    similarity = anchor_similarity(anchors(F.col("a")), anchors(F.col("b")))
    scores = [
        row[0]
        for row in table("a string, b string", *pairs).select(similarity).collect()
    ]
    assert scores == [1, pytest.approx(0.6, abs=0.03), 0, 1, 0]


def test_aligns_shifted_passage_regardless_of_context(documents, table):
    passage = generate_text("passage", 100)
    docs = documents(
        f"{generate_text(1, 10)} {passage}",
        f"{generate_text(2, 47)} {passage} {generate_text(3, 9)}",
        "x",
    )
    pairs = table("doc_id long, other_id long", (0, 1), (0, 1), (0, 2), (0, None))
    [match] = align_documents(with_anchors(docs), pairs).collect()
    passage_anchors = closed_syncmers(passage, 5, 1)
    assert match == (
        0,
        1,
        37,
        len(passage_anchors),
        10 + passage_anchors[0][0],
        10 + passage_anchors[-1][0],
    )


def test_edge_case_documents(odd_docs):
    anchored_df = with_anchors(odd_docs.withColumn("anchors", odd_docs.lang))
    rows = anchored_df.withColumn("anchors", format_anchors(F.col("anchors"))).collect()
    assert len(rows) == 15 and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    anchor_counts = {row.doc_id: len(row.anchors) // 8 for row in rows}
    assert [anchor_counts[doc_id] for doc_id in (3, 4, 5, 7)] == [0, 0, 0, 1]
    assert anchor_counts[6] > 55_000 and anchor_counts[10] > 1
    assert len({row.anchors for row in rows if row.text == generate_text(1, 80)}) == 1


def test_empty_table(no_docs):
    assert with_anchors(no_docs).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark, corpus_dir):
    plan = physical_plan(
        with_anchors(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
