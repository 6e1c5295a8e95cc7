from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from segmentlab.llm.encoders import load_tokenizer_encoder
from segmentlab.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path
from segmentlab.llm.ragged import Ragged
from segmentlab.llm.simple8b import ESCAPE, pack
from segmentlab.llm.token_files import Segment, read_token_files, write_token_files
from segmentlab.sources.storage import Folder
from tests.llm.corpus import EDGE_CASE_TEXTS, build_edge_case_documents, generate_text

PATH = vocabulary_path(WORD_VOCABULARY)
LIBRARY = Tokenizer.from_file(PATH)
BY_WORD = load_tokenizer_encoder(PATH, end_id=2, by_word=True)

IDS = st.sampled_from([0, 1, 7, 255, 49_407, ESCAPE - 1, ESCAPE, -100, (1 << 31) - 1])
RUNS = st.lists(
    st.tuples(IDS | st.integers(0, 70_000), st.sampled_from([1, 2, 5, 130, 700]))
)


def expected_ids(text):
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "token files"))


@given(RUNS, st.data())
@settings(deadline=None, max_examples=300)
def test_packed_ids_round_trip_for_any_range(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.int32)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    packed = pack(ids)
    assert packed.unpack(0, len(ids)).tolist() == ids.tolist()
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()


def test_pack_uses_densest_simple8b_selector():
    packed = pack(
        np.array([0] * 240 + [1] * 60 + [4095] * 5 + [1, 2, 3, 32_767] + [-100])
    )
    assert ((packed.words >> 60) & 15).tolist() == [0, 2, 11, 12, 15]
    assert (
        packed.words.view(np.uint64)[3]
        == 12 << 60 | 32_767 << 45 | 3 << 30 | 2 << 15 | 1
    )
    assert packed.escapes.tolist() == [-100]


def test_segment_supports_random_access_and_detects_corruption():
    ids = Ragged.from_sizes(np.arange(5000), [1500, 0, 3500])
    serialized = Segment(
        pa.array([7, None, 9]), ids.bounds, pack(ids.values)
    ).to_bytes()
    segment = Segment.from_bytes(serialized)
    assert segment.doc_ids.to_pylist() == [7, None, 9]
    assert segment.tokens(2, 3).values.tolist() == ids[2].tolist()
    # Simulate a truncated segment and a corrupted header.
    for corrupted in (serialized[:-8], b"X" + serialized[1:]):
        with pytest.raises(ValueError, match="whole segment"):
            Segment.from_bytes(corrupted)


@given(EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=1000)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids = BY_WORD(Ragged.from_arrow(pa.array(texts, pa.string())))
    assert [row.tolist() for row in ids] == list(map(expected_ids, texts))


@pytest.mark.parametrize("name", [WORD_VOCABULARY, BYTE_VOCABULARY])
def test_skipping_normaliser_for_plain_words_preserves_ids(name):
    letters = [chr(code) for code in range(0x140) if chr(code).isalpha()]
    texts = [f"{a}{b} {b}{a}\n{a}{b}{a}" for a in letters for b in letters[::3]]
    path = vocabulary_path(name)
    ids = load_tokenizer_encoder(path, end_id=2, by_word=True)(
        Ragged.from_arrow(pa.array(texts))
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [row[:-1].tolist() for row in ids] == [encoding.ids for encoding in expected]


def test_shards_preserve_document_order(documents, folder, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [generate_text(seed, seed % 40, "bb") for seed in range(300)]
    write_token_files(
        documents(*texts).repartition(5), folder, load_tokenizer_encoder(PATH, end_id=2)
    )
    assert len((folder / "shards").names()) == 8
    # Simulate a partial file left by a lost executor.
    (folder / "shards").write_text("000001-lost.s8b", "half a file")

    rows = read_token_files(folder).orderBy("doc_id").collect()
    expected = map(expected_ids, texts)
    assert [row.ids for row in rows] == list(expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents("again"), folder, BY_WORD)


def test_document_longer_than_a_segment_is_not_split(documents, folder):
    write_token_files(documents("a", "word " * 500_000, "b"), folder, BY_WORD)
    rows = read_token_files(folder, raw=True).orderBy("doc_id").collect()
    assert [(row.start, row.n_tokens) for row in rows] == [
        (0, 2),
        (2, 500_001),
        (500_003, 2),
    ]
    assert np.frombuffer(rows[2].ids, "<i4").tolist() == expected_ids("b")


def test_edge_case_rows(odd_docs, folder):
    write_token_files(odd_docs, folder, BY_WORD)
    rows = read_token_files(folder).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        doc[0] for doc in build_edge_case_documents()
    ]
    assert sorted(row.ids for row in rows) == sorted(
        expected_ids(doc[1]) for doc in build_edge_case_documents()
    )


def test_empty_table(no_docs, folder):
    write_token_files(no_docs, folder, BY_WORD)
    assert read_token_files(folder).collect() == []
