from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from segmentlab.llm.jobs import BYTE_VOCABULARY, vocabulary_path
from segmentlab.sources.storage import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, apply_random_edits, generate_text


def run_stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        yield docs


def test_pipeline_applies_all_stages(spark, table, tmp_path):
    clean_texts = [
        generate_text(seed, 200, lang) for seed, lang in enumerate(["aa", "bb"] * 10)
    ]
    text_with_quote = (
        f"{generate_text('own', 90)} {' '.join(clean_texts[2].split()[20:80])}"
    )
    texts = [
        *clean_texts,
        "4 8 15 16",
        clean_texts[0],
        apply_random_edits(clean_texts[4], 1, 2),
        text_with_quote,
    ]
    langs = [*["aa", "bb"] * 10, "aa", "aa", "aa", None]
    rows = [(i, text, langs[i], "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    table(DOCUMENT_SCHEMA, *rows).write.parquet(str(tmp_path / "documents.parquet"))

    token_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    expected = dict(enumerate(clean_texts)) | {23: f"{generate_text('own', 90)} "}
    assert {row.doc_id: tokenizer.decode(row.ids) for row in token_rows} == expected
    copy_counts = Counter(row.doc_id for row in token_rows)
    assert {copy_counts[doc_id] for doc_id in range(0, 20, 2)} == {2} and min(
        copy_counts.values()
    ) == 1


def test_training_order_is_recoverable_after_tokenization(spark, table, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "7"})
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id), "aa", "web", 0)
        for doc_id in range(100)
    ]
    mixed_df = (
        table(DOCUMENT_SCHEMA, *rows)
        .repartitionByRange(5, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    tokens_df = materialize(
        corpus_pipeline.encode_tokens(spark, materialize(mixed_df), "")
    )
    assert [
        row.doc_id for row in tokens_df.orderBy("training_order").collect()
    ] == list(range(100))


def test_edge_case_rows(spark, odd_docs):
    *intermediate_dfs, tokens_df = run_stages(spark, odd_docs)
    assert all(docs.dtypes == odd_docs.dtypes for docs in intermediate_dfs)
    recognised, doc_deduped, span_deduped, mixed = (
        Counter(r.doc_id for r in df.collect()) for df in intermediate_dfs
    )
    assert recognised == {1: 2, 2: 2, 6: 1, 7: 1, 8: 1, 10: 1, None: 2}
    assert doc_deduped == span_deduped == recognised - Counter([1, None])
    assert (
        mixed
        == Counter(row.doc_id for row in tokens_df.collect())
        <= doc_deduped + doc_deduped
    )


@pytest.mark.parametrize("stage, rows", [(1, 13), (2, 15), (4, 15)])
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, odd_docs, stage, rows
):
    assert len(corpus_pipeline.STAGES[stage][1](spark, odd_docs, "").collect()) == rows


def test_empty_table(spark, no_docs):
    assert [docs.count() for docs in run_stages(spark, no_docs)] == [0] * 5
