import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentlab.llm import components, frames
from segmentlab.llm.ragged import Ragged
from segmentlab.llm.shingles import build_shingle_sets
from segmentlab.llm.tasks import map_slices
from segmentlab.sources.storage import Folder
from tests.llm.corpus import get_shingles, label_connected_components

TEXTS = st.lists(
    st.none() | st.text("aAbéÉ \t\n\x0b\x0c\r\x00\x1c\xa0", max_size=40), max_size=6
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    batch = pa.array(["left out", *texts], pa.string())[1:]
    hashed = [set(row) for row in build_shingle_sets(Ragged.from_arrow(batch), width)]
    unhashed = [get_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@pytest.mark.parametrize("text", ["", None])
def test_zero_byte_batch_has_no_shingles(spark, documents, text):
    shingle_counts = map_slices(
        spark,
        "text",
        lambda texts: pa.array(build_shingle_sets(texts, 3).sizes),
        "long",
    )
    assert documents(text).select(shingle_counts).collect() == [(0,)]


@pytest.mark.parametrize("filter_rows, most", [(frames.FILTER_ROWS, 400), (2, 2001)])
def test_join_prefilter_preserves_rows_and_has_no_false_negatives(
    table, monkeypatch, filter_rows, most
):
    monkeypatch.setattr(frames, "FILTER_ROWS", filter_rows)
    rows = [(None,), (-1000,), *zip(range(-1000, 1000))]
    df = table("key long", *rows)
    join_keys = rows[2::10]
    candidates, unmatched = (
        split_df.collect()
        for split_df in frames.split_join_candidates(
            df, df.key, table("key long", *join_keys)
        )
    )
    assert Counter(candidates + unmatched) == Counter(rows)
    assert set(unmatched).isdisjoint(join_keys) and len(candidates) <= most


def test_slices_respect_row_boundaries():
    rows = Ragged.from_arrow(pa.array(["ab", "", "cdefgh", "i", "j"]))
    assert [chunk.to_strings() for chunk in rows.slices(3)] == [
        ["ab", ""],
        ["cdefgh"],
        ["i", "j"],
    ]


@pytest.mark.parametrize("task_links", [components.TASK_LINKS, 40])
def test_connected_components_on_chain_star_and_random_edges(
    spark, table, tmp_path, monkeypatch, task_links
):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)] + [
        (300, node) for node in range(301, 400)
    ]
    edges += [tuple(rng.sample(range(400, 600), 2)) for _ in range(120)]
    edges_df = table("node long, other long", *edges, (700, 700))
    actual = dict(
        components.connected_components(
            edges_df, Folder(spark, str(tmp_path))
        ).collect()
    )
    expected = label_connected_components(600, edges)
    assert set(actual) == {node for edge in edges for node in edge}
    assert all(
        expected[node] == expected[component] for node, component in actual.items()
    )
    assert len(set(actual.values())) == len({expected[node] for node in actual})
