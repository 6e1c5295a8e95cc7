import random
from fractions import Fraction

import numpy as np
import pytest

from segmentlab.llm import neighbourhoods
from segmentlab.llm.minhash import BandMatcher, tune_bands
from segmentlab.llm.ragged import Ragged
from segmentlab.llm.substrings import remove_duplicate_spans
from segmentlab.sources.storage import Folder
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    apply_random_edits,
    generate_text,
    remove_duplicate_passages,
)


def test_tuned_bands_have_high_recall_at_threshold_and_few_false_positives():
    matcher = BandMatcher(Fraction(4, 5), 5, 50, *tune_bands(0.8, 0.99))
    tokens = np.random.default_rng(0).integers(0, 1 << 64, (5000, 100), np.uint64)

    def collision_rate(shift):
        batches = (
            Ragged.from_rows(rows, np.uint64)
            for rows in (tokens[:, shift:], tokens[:, :-shift])
        )
        return np.equal(*map(matcher.band_keys, batches)).any(axis=1).mean()

    assert collision_rate(10) > 0.985 and collision_rate(40) < 0.005


def test_tune_bands_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        tune_bands(0.01, 0.9999)


def test_removes_only_long_passages_seen_in_earlier_documents(documents):
    passage = generate_text("passage", 50, "cc")
    short_passage = generate_text("short", 49)
    original = f"{passage}\n{short_passage}\n{passage}"
    texts = [
        original,
        f"Intro é\n{passage} x\nend",
        f"a {short_passage} b",
        f"{generate_text(1, 40)} {passage} end",
    ]
    rows = remove_duplicate_spans(documents(*texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        original,
        "Intro é\nend",
        texts[2],
        f"{generate_text(1, 40)}  end",
    ]
    assert [row.removed_paragraphs for row in rows] == [0, 1, 0, 0]
    assert rows[1].removed_spans == [(9, 9 + len(passage.encode()) + 3)]


def test_removes_entire_duplicate_passage_regardless_of_line_breaks(documents):
    layouts = [(33, 54, 37), (1, 200, 1), (50, 3, 60, 70, 0, 50)]
    texts = [
        "\n".join(generate_text(f"{layout} {i}", size) for i, size in enumerate(layout))
        for layout in layouts
    ]
    rows = remove_duplicate_spans(documents(*texts, *texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [*texts, "", "", ""]
    assert [row.removed_spans for row in rows[3:]] == [
        [(0, len(text))] for text in texts
    ]
    assert [row.removed_paragraphs for row in rows] == [0, 0, 0, 1, 1, 4]


def test_deduplicates_passage_whose_first_occurrence_has_a_paragraph_removed(documents):
    prefix = generate_text(1, 33)
    middle = generate_text(2, 54)
    suffix = generate_text(3, 37)
    passage = f"{prefix}\n{middle}\n{suffix}"
    quote = " ".join([prefix, *middle.split()[:20]])
    texts = [middle, passage, passage, quote, f"{generate_text(4, 40)} {quote}"]
    rows = remove_duplicate_spans(documents(*texts)).orderBy("doc_id").collect()
    expected = [middle, f"{prefix}\n{suffix}", "", quote, f"{generate_text(4, 40)} "]
    assert [row.text for row in rows] == expected


@pytest.mark.parametrize("chunk_weight", [neighbourhoods.CHUNK_WEIGHT, 3000])
def test_deduplicated_texts_match_brute_force(documents, monkeypatch, chunk_weight):
    monkeypatch.setattr(neighbourhoods, "CHUNK_WEIGHT", chunk_weight)
    paragraph = generate_text("common", 110, "bb")
    quote = generate_text("quote", 60)
    lines = "\n".join(generate_text(f"line {number}", 19) for number in range(4))
    span_factories = [
        lambda seed: f"\n{apply_random_edits(paragraph, seed, seed % 5)}\n",
        lambda seed: f" {quote.upper() if seed % 2 else quote} ",
        lambda seed: f" {lines} ",
        lambda seed: f" {'la ' * (45 + seed % 10)}",
        lambda seed: "\n\n",
    ]
    texts = [
        generate_text(seed, 10 + seed)
        + span_factories[seed % 7 % 5](seed)
        + generate_text(f"end {seed}", 30)
        for seed in range(120)
    ]
    rows = (
        remove_duplicate_spans(documents(*texts), recall=0.99999)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == remove_duplicate_passages(texts, 50)
    assert sum(row.removed_paragraphs for row in rows) > 20


@pytest.mark.parametrize("min_words", [1, 12])
def test_overlapping_excerpt_removal_matches_brute_force(documents, min_words):
    rng = random.Random(0)
    words = f"{generate_text(1, 60)} {'la ' * 40}{generate_text(2, 60)}".split()

    def sample_excerpt():
        excerpt_words = words[rng.randrange(len(words)) :][: rng.randint(5, 45)]
        return "".join(word + rng.choice("\n" + " " * 14) for word in excerpt_words)

    texts = [
        f"{sample_excerpt()}{generate_text(f'own {seed}', 3)} {sample_excerpt()}"
        for seed in range(60)
    ]
    deduped_df = remove_duplicate_spans(
        documents(*texts), min_words=min_words, recall=0.99999
    )
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == remove_duplicate_passages(texts, min_words)


def test_intermediate_tables_are_deleted_after_each_step(documents, monkeypatch):
    writes = []
    column_snapshots = []
    write_table = Folder.write_table

    def spy_write_table(folder, name, df):
        writes.append((folder, name, df.columns))
        stored_df = write_table(folder, name, df)
        column_snapshots.append(
            {
                col
                for parent, table, columns in writes
                if parent.holds(table)
                for col in columns
            }
        )
        return stored_df

    monkeypatch.setattr(Folder, "write_table", spy_write_table)
    quote = generate_text("quote", 60)
    texts = [f"{generate_text(seed, 40)} {quote}" for seed in range(3)]
    rows = remove_duplicate_spans(documents(*texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == remove_duplicate_passages(texts, 50) != texts
    step_marker_columns = {"routes", "minima", "clear"}
    assert step_marker_columns <= set().union(*column_snapshots)
    assert max(len(columns & step_marker_columns) for columns in column_snapshots) == 1


def test_edge_case_rows(odd_docs):
    input_df = odd_docs.withColumns(
        {"before": odd_docs.text, "removed_spans": odd_docs.lang}
    )
    rows = remove_duplicate_spans(input_df).collect()
    assert len(rows) == 15 and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    changed = [
        (row.doc_id, row.before, row.text) for row in rows if row.text != row.before
    ]
    assert changed == [(None, generate_text(1, 80), "")]
    assert sum(len(row.removed_spans) for row in rows) == 1


def test_empty_table(no_docs):
    assert remove_duplicate_spans(no_docs).count() == 0
