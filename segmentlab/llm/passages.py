"""Find word n-grams that occur verbatim in an earlier document, ignoring paragraph boundaries.

Each sliding window of words gets a single-value MinHash. Adjacent windows usually share it, so
this takes about one row per dozen words. Only windows whose MinHash collides with another
document's are compared in full. Adjacent windows with the same MinHash are grouped into a run and
joined to the first run with that MinHash. Only unmatched windows are shuffled individually.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns
from segmentlab.llm.frames import document_key, split_join_candidates, materialise
from segmentlab.llm.ragged import Ragged, to_list_array, concat_ranges, to_struct_array
from segmentlab.llm.shingles import Words
from segmentlab.llm.tasks import SLICE_VALUES, map_slices
from segmentlab.sources.storage import Folder, temporary_folder

# Spans are never nested, so merged spans start and end at the gaps between adjacent spans.
MERGED_SPANS_SQL = """zip_with(
    filter(spans, (it, i) -> i = 0 OR spans[i - 1].stop < it.start).start,
    filter(spans, (it, i) -> i = size(spans) - 1 OR it.stop < spans[i + 1].start).stop,
    (start, stop) -> named_struct('start', start, 'stop', stop)
)"""

# Binary search the sorted removed spans (``gone``) for one that fully contains the span ``it``.
_IS_REMOVED_SQL = """aggregate(
    sequence(length(bin(size(gone))) - 1, 0, -1),
    0,
    (i, bit) -> if(get(gone, i + shiftleft(1, bit)).start <= it.start, i + shiftleft(1, bit), i),
    i -> it.start >= gone[i].start AND it.stop <= gone[i].stop
)"""

# Each run stores its MinHash in ``hash``. Its windows' byte offsets are relative to ``start``.
_WINDOW_RUNS_SCHEMA = """array<struct<
    hash: long, start: long, stop: long,
    hashes: array<long>, starts: array<int>, stops: array<int>, clear: array<boolean>
>>"""


def find_duplicate_windows(
    docs: DataFrame, removed_spans: DataFrame, length: int, work_dir: Folder
) -> DataFrame:
    """Return ``document``, ``start`` and ``stop`` for each duplicate window of ``length`` words.

    ``removed_spans`` has the same columns. Windows fully inside a removed span count as neither
    originals nor duplicates. Windows that partially overlap one are reported as usual, but are not
    intact copies, so the first document with an intact copy keeps it. The result must be read
    before ``work_dir`` is deleted.
    """
    texts = docs.select(document_key().alias("document"), "text")
    with temporary_folder(docs.sparkSession) as temp_dir:
        candidates = materialise(
            work_dir, _find_candidate_documents(texts, removed_spans, length, temp_dir)
        )
    with temporary_folder(docs.sparkSession) as temp_dir:
        runs = materialise(temp_dir, _find_candidate_runs(texts, candidates, length))
        compared = materialise(work_dir, _match_against_first_run(runs, temp_dir))

    unresolved = compared.filter("NOT known")
    first_occurrences = aggregate(
        unresolved,
        ["hash"],
        first="min(document)",
        first_clear="min(if(clear, document, NULL))",
        holders="count(*)",
    )
    matches = unresolved.join(
        materialise(work_dir, first_occurrences.filter("holders > 1")), "hash"
    )
    duplicates = matches.filter("document != if(clear, first_clear, first)")
    span_cols = ["document", "start", "stop"]
    return duplicates.select(span_cols).union(
        compared.filter("known").select(span_cols)
    )


def _find_candidate_documents(
    texts: DataFrame, removed_spans: DataFrame, length: int, work_dir: Folder
) -> DataFrame:
    """Return documents with MinHash collisions (``shared``) and their removed spans (``gone``)."""
    spans = aggregate(
        removed_spans,
        ["document"],
        spans="sort_array(collect_set(struct(start, stop)))",
    )
    merged_spans = materialise(
        work_dir, spans.selectExpr("document", f"{MERGED_SPANS_SQL} AS gone")
    )

    return_type = "array<struct<hash: long, start: long, stop: long>>"
    minhashes = map_slices(
        texts.sparkSession,
        "text",
        lambda batch: _Windows(batch, length).minima(),
        return_type,
    )
    affected, unaffected = (
        df.select("document", minhashes.alias("minima"))
        for df in split_join_candidates(texts, F.col("document"), merged_spans)
    )
    per_text = affected.join(merged_spans, "document", "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    remaining_sql = f"array_distinct(filter(minima, it -> gone IS NULL OR NOT {_IS_REMOVED_SQL}).hash)"
    doc_hashes = materialise(
        work_dir, per_text.selectExpr("document", f"{remaining_sql} AS minima")
    )
    entries = doc_hashes.selectExpr("document", "explode(minima) AS hash")
    shared_hashes = materialise(
        work_dir, entries.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = aggregate(
        entries.join(shared_hashes, "hash"), ["document"], shared="collect_set(hash)"
    )
    return candidates.join(merged_spans, "document", "left")


def _find_candidate_runs(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    candidate_texts, _ = split_join_candidates(texts, F.col("document"), candidates)
    schema = f"document {texts.schema['document'].dataType.simpleString()}, found {_WINDOW_RUNS_SCHEMA}"
    runs = candidates.join(candidate_texts, "document").mapInArrow(
        partial(_extract_candidate_windows, length), schema
    )
    return runs.selectExpr("document", "inline(found)").drop("stop")


def _match_against_first_run(runs: DataFrame, work_dir: Folder) -> DataFrame:
    """Match windows against the first run with the same MinHash.

    Returns confirmed duplicates (``known``) and unresolved windows. Identical windows share a
    MinHash, so none can occur in a document before the first run. An intact (``clear``) window in
    that run resolves all its occurrences; any other resolves only those that are not intact either.
    """
    first_runs = aggregate(runs, ["hash"], first="min(struct(document, hashes, clear))")
    joined = runs.join(materialise(work_dir, first_runs), "hash")
    explode_sql = (
        "inline(arrays_zip(hashes, starts, stops, clear)) AS (hash, start, stop, clear)"
    )
    windows = add_columns(
        joined.selectExpr("document", "first", "start AS origin", explode_sql),
        known="(get(first.clear, int(array_position(first.hashes, hash)) - 1) >= clear) IS TRUE",
    )
    return windows.filter("NOT known OR document != first.document").selectExpr(
        "document",
        "if(known, NULL, hash) AS hash",
        "origin + start AS start",
        "origin + stop AS stop",
        "clear",
        "known",
    )


def _rolling_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``window_size`` consecutive values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


class _Windows:
    """Sliding windows of ``length`` words, each with a MinHash (``least``) and a byte range."""

    def __init__(self, texts: Ragged, length: int):
        # Half-window shingles are long enough to be rare but short enough for many windows to share.
        width = (length + 1) // 2
        self.texts = texts
        self.length = length
        self.words = Words.of(texts)
        self.shingles, self.first_words = self.words.runs(width, min_words=length)
        self.per_window = length - width + 1
        counts = np.maximum(self.shingles.sizes - self.per_window + 1, 0)
        self.places = concat_ranges(self.shingles.bounds[:-1], counts)
        self.least = _rolling_extreme(
            np.minimum, self.shingles.values, self.per_window
        )[self.places]

    def minima(self) -> pa.Array:
        """Return each text's window MinHashes and the byte range their windows may cover."""
        hashes = self.shingles.values
        minhashes = np.zeros(len(hashes) + self.per_window - 1, np.uint64)
        minhashes[self.places + self.per_window - 1] = self.least
        is_minimum = _rolling_extreme(np.maximum, minhashes, self.per_window) == hashes
        word_indices = self.first_words[is_minimum]
        bounds = self.words.hashes.bounds
        next_text = bounds.searchsorted(word_indices, "right")
        first_words = np.maximum(
            word_indices - self.per_window + 1, bounds[next_text - 1]
        )
        last_words = np.minimum(word_indices + self.length, bounds[next_text]) - 1
        return self._by_text(
            hashes[is_minimum],
            self.words.starts[first_words],
            self.words.stops[last_words],
        )

    def suspects(
        self, shared_hashes: np.ndarray, removed_spans: tuple[np.ndarray, np.ndarray]
    ) -> pa.Array:
        """Return each text's runs of windows that have a shared MinHash and are not fully removed."""
        first_words, (removed_starts, removed_stops) = (
            self.first_words[self.places],
            removed_spans,
        )
        starts = self.words.starts[first_words]
        stops = self.words.stops[first_words + self.length - 1]
        is_intact = removed_stops.searchsorted(
            starts, "right"
        ) == removed_starts.searchsorted(stops)
        is_removed = removed_starts.searchsorted(
            starts, "right"
        ) > removed_stops.searchsorted(stops)
        is_candidate = ~is_removed & np.asarray(
            pc.is_in(self.least.view(np.int64), pa.array(shared_hashes))
        )
        hashes = self.words.runs(self.length, min_words=self.length)[0].values
        hashes, minhashes, starts, stops, is_intact = (
            array[is_candidate]
            for array in (hashes, self.least, starts, stops, is_intact)
        )

        is_boundary = np.ones(len(hashes) + 1, bool)
        is_boundary[1:-1] = (minhashes[1:] != minhashes[:-1]) | (
            starts[1:] >= stops[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        # Repetitive text can have the same MinHash throughout, so cap the length of each run.
        run_starts = concat_ranges(
            boundaries[:-1],
            (np.diff(boundaries) - 1) // self.per_window + 1,
            self.per_window,
        )
        bounds = np.append(run_starts, len(hashes))
        run_offsets = np.repeat(starts[run_starts], np.diff(bounds))
        return self._by_text(
            minhashes[run_starts],
            starts[run_starts],
            stops[bounds[1:] - 1],
            hashes=to_list_array(bounds, hashes.view(np.int64)),
            starts=to_list_array(bounds, (starts - run_offsets).astype(np.int32)),
            stops=to_list_array(bounds, (stops - run_offsets).astype(np.int32)),
            clear=to_list_array(bounds, is_intact),
        )

    def _by_text(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        /,
        **extra_fields,
    ) -> pa.Array:
        bounds = np.searchsorted(starts, self.texts.bounds)
        text_offsets = np.repeat(self.texts.bounds[:-1], np.diff(bounds))
        span_fields = {"start": starts - text_offsets, "stop": stops - text_offsets}
        return to_list_array(
            bounds,
            to_struct_array(hash=hashes.view(np.int64), **span_fields, **extra_fields),
        )


def _extract_candidate_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in Ragged.from_arrow(batch["text"]).slices(SLICE_VALUES):
            rows, batch = batch[: len(texts)], batch[len(texts) :]
            text_offsets = np.repeat(
                texts.bounds[:-1], rows["gone"].value_lengths().fill_null(0)
            )
            removed_spans = tuple(
                text_offsets + endpoints.to_numpy()
                for endpoints in rows["gone"].flatten().flatten()
            )
            runs = _Windows(texts, length).suspects(
                rows["shared"].flatten().to_numpy(), removed_spans
            )
            yield pa.record_batch({"document": rows["document"], "found": runs})
