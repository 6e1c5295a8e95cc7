"""Test that each batch is committed to the table atomically and exactly once."""

import pytest

from segmentlab.operators import sizing
from segmentlab.sources import batch_table
from segmentlab.sources.batch_table import BatchTable
from segmentlab.sources.storage import Folder, Manifests

SCHEMA = "key int, note string"


@pytest.fixture
def stored(spark, tmp_path):
    return BatchTable(Folder(spark, str(tmp_path)), SCHEMA, keys=("key",))


@pytest.mark.parametrize(
    "limits",
    [
        [],
        [(batch_table, "FOLDED_AT_ONCE", 2)],
        [(sizing, "SMALL_BYTES", 0), (sizing, "FEW_ROWS", 0)],
    ],
    ids=["as changes", "folded", "too large to broadcast"],
)
def test_upserts_replace_only_earlier_rows(stored, table, monkeypatch, limits):
    for limit in limits:
        monkeypatch.setattr(*limit)
    assert stored.read().collect() == []
    stored.merge(0, inserts=table(SCHEMA, (1, "a"), (1, "a"), (2, "b"), (3, "c")))
    stored.merge(
        7, upserts=table(SCHEMA, (1, "d")), inserts=table(SCHEMA, (1, "e"), (2, "f"))
    )
    stored.merge(3, upserts=table(SCHEMA, (3, "g")))
    stored.merge(8, upserts=table("key int", (3,)))
    stored.merge(7, upserts=table(SCHEMA, (2, "repeated batch")))
    assert sorted(stored.read().collect()) == [
        (1, "d"),
        (1, "e"),
        (2, "b"),
        (2, "f"),
        (3, None),
    ]
    assert stored.read(matching=table("key int", (3,), (4,))).collect() == [(3, None)]


def test_appended_batches_are_compacted_and_manifest_stays_small(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLDED_AT_ONCE", 3)
    folder = Folder(spark, str(tmp_path))
    append_table = BatchTable(folder, SCHEMA)
    for batch_id in range(13):
        append_table.merge(batch_id, inserts=table(SCHEMA, (batch_id, "a")))
    assert sorted(row.key for row in append_table.read().collect()) == list(range(13))
    manifest = Manifests(folder / "manifests").read()
    assert manifest["batches"] == [[0, 12]]
    assert [compaction_level for _, compaction_level in manifest["folders"]] == [
        2,
        1,
        0,
    ]


def test_publish_overwrites_table(stored, table):
    stored.publish(0, table(SCHEMA, (1, "a")))
    stored.publish(1, table(SCHEMA, (2, "b")))
    stored.publish(0, table(SCHEMA, (3, "repeated batch")))
    assert stored.read().collect() == [(2, "b")]


def test_uncommitted_batch_is_not_visible(stored, table, stop_at_next_commit):
    stored.merge(0, upserts=table(SCHEMA, (1, "a")))
    with stop_at_next_commit(after=False):
        stored.merge(1, upserts=table(SCHEMA, (1, "b")))
    assert (stored.has(1), stored.read().collect()) == (False, [(1, "a")])
    stored.merge(1, upserts=table(SCHEMA, (1, "b")))
    assert stored.read().collect() == [(1, "b")]


def test_write_conflict_raises_instead_of_losing_a_batch(stored, table, monkeypatch):
    original_write_table = Folder.write_table

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        stored.merge(1, upserts=table(SCHEMA, (1, "faster")))
        original_write_table(*args)

    monkeypatch.setattr(Folder, "write_table", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        stored.merge(2, upserts=table(SCHEMA, (1, "slower")))
    assert (stored.has(2), stored.read().collect()) == (False, [(1, "faster")])
