import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from segmentlab.llm import jobs, jobs_sql
from tests.llm.corpus import split_words


@pytest.fixture(scope="module")
def corpus(corpus_dir):
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


def encode_with_library(vocabulary_name, corpus):
    tokenizer = Tokenizer.from_file(jobs.vocabulary_path(vocabulary_name))
    return [
        tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        for doc in corpus
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            jobs.similar_documents, jobs_sql.SHINGLE_COMPONENTS_SQL, id="documents"
        ),
        pytest.param(
            jobs.similar_embeddings, jobs_sql.COSINE_COMPONENTS_SQL, id="embeddings"
        ),
    ],
)
def test_components_match_sql(spark, corpus_dir, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    assert sorted(job(spark, corpus_dir).collect()) == sorted(
        connection.sql(sql).fetchall()
    )


def test_round_trip_digests(spark, corpus_dir, corpus):
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(doc["text"] or ""),
        )
        for doc, ids in zip(corpus, encode_with_library("byte_bpe_50k.json", corpus))
    ]
    assert sorted(jobs.bpe_round_trip(spark, corpus_dir).collect()) == expected


def test_exported_offsets_and_checksums(spark, corpus_dir, corpus):
    expected, offset = [], 0
    for doc, ids in zip(corpus, encode_with_library("word_bpe_49k.json", corpus)):
        ids_with_eos = np.array([*ids, 2], "<u4")
        expected.append(
            (doc["doc_id"], offset, len(ids_with_eos), zlib.crc32(ids_with_eos))
        )
        offset += len(ids_with_eos)
    assert sorted(jobs.export_tokens(spark, corpus_dir).collect()) == expected


def test_long_passages_are_deduplicated_across_documents(spark, corpus_dir, corpus):
    def shingle_hashes(text):
        words = split_words(text)
        return {
            hash(window) for window in zip(*(words[offset:] for offset in range(50)))
        }

    rows = sorted(jobs.dedup_passages(spark, corpus_dir).collect())
    original_hashes = [shingle_hashes(doc["text"]) for doc in corpus]
    doc_counts = Counter(
        h
        for row, hashes in zip(rows, original_hashes)
        for h in shingle_hashes(row.text) & hashes
    )
    assert max(doc_counts.values()) == 1
    assert 0.02 < np.mean([row.removed_bytes > 0 for row in rows]) < 0.3
    for row, doc in zip(rows, corpus, strict=True):
        assert len(row.text.encode()) + row.removed_bytes == len(doc["text"].encode())


def test_curriculum_mix_meets_source_targets(spark, corpus_dir, corpus):
    sizes = Counter()
    for doc in corpus:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    low, high = 0, 2 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 2 * sizes[source]) for source in sizes
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sizes.total()
            else (low, scale)
        )

    rows = sorted(jobs.curriculum_mix(spark, corpus_dir).collect())
    assert [row.size for row in rows] == [
        len(split_words(doc["text"])) for doc in corpus
    ]
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        [source_stats] = {(row.source_size, row.target) for row in source_rows}
        assert source_stats == (sizes[source], pytest.approx(target))
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_language_accuracy_on_held_out_documents(spark, corpus_dir, corpus):
    rows = sorted(jobs.identify_languages(spark, corpus_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == doc["lang"] for row, doc in zip(rows, corpus) if row.held_out
    ]
    assert np.mean(is_correct) > 0.98
