import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from segmentlab.llm import bpe, pieces
from segmentlab.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from segmentlab.llm.ragged import Ragged
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_text

PATH = vocabulary_path(BYTE_VOCABULARY)


@cache
def both_tokenizers():
    return bpe.BytePairCodec(Path(PATH).read_text()), Tokenizer.from_file(PATH)


def check_against_library(texts, codec=None):
    codec = codec or both_tokenizers()[0]
    reference = both_tokenizers()[1]
    ids = codec.encode(Ragged.from_arrow(pa.array(texts, pa.string())))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in ids] == expected
    assert codec.decode(ids) == texts


@given(EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=1000)
def test_encode_matches_reference_tokenizer(texts):
    check_against_library(texts)


def test_every_token_matches_reference_alone_and_concatenated():
    reference = both_tokenizers()[1]
    tokens = reference.decode_batch(
        [[token_id] for token_id in range(reference.get_vocab_size())]
    )
    check_against_library([*tokens, *map("".join, zip(tokens, reversed(tokens)))])


def test_repeated_characters_merge_left_to_right():
    check_against_library(
        [character * count for character in "a=. \n0é" for count in range(140)]
    )


def test_piece_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_ROWS", 20)
    small_cache_codec = bpe.BytePairCodec(Path(PATH).read_text())
    for seed in range(6):
        check_against_library([generate_text(seed % 3, 50, "cc")], small_cache_codec)


@given(st.lists(st.integers(0, 300) | st.integers(0, 60_000)))
@settings(deadline=None)
def test_decode_matches_reference_tokenizer(ids):
    codec, reference = both_tokenizers()
    batch = Ragged.from_arrow(pa.array([ids], pa.list_(pa.int32())))
    assert codec.decode(batch) == [reference.decode(ids, skip_special_tokens=False)]


def test_token_unreachable_by_merges_is_not_emitted():
    config = json.loads(Path(PATH).read_text())
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    [ids] = bpe.BytePairCodec(json.dumps(config)).encode(
        Ragged.from_arrow(pa.array(["abc"]))
    )
    assert ids.tolist() == [byte_vocab["a"], 256]


def test_rejects_non_byte_level_vocabulary(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(no_docs, vocabulary_path(WORD_VOCABULARY))


def test_edge_case_documents(odd_docs):
    encoded_df = bpe.encode(odd_docs.withColumn("ids", odd_docs.lang), PATH)
    rows = bpe.decode(encoded_df, PATH).collect()
    reference = both_tokenizers()[1]
    assert len(rows) == 15 and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert all(row.ids == reference.encode(row.text or "").ids for row in rows)
    assert all(row.decoded == (row.text or "") for row in rows)


def test_null_and_unknown_ids_are_skipped(table):
    ids_df = table("ids array<int>", (None,), ([],), ([64, None, -1, 99_999, 65],))
    assert [row.decoded for row in bpe.decode(ids_df, PATH).collect()] == ["", "", "ab"]


def test_empty_table(no_docs):
    assert bpe.round_trip(no_docs, PATH).collect() == []
