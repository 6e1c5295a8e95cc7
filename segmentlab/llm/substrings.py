"""Substring deduplication: remove long passages that already occur in an earlier document."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate
from segmentlab.llm.frames import (
    attach,
    document_key,
    let,
    split_join_candidates,
    materialise,
)
from segmentlab.llm.minhash import BandMatcher, tune_bands
from segmentlab.llm.neighbourhoods import cluster_units
from segmentlab.llm.passages import MERGED_SPANS_SQL, find_duplicate_windows
from segmentlab.llm.shingles import as_ratio
from segmentlab.sources.storage import create_scratch_folder, temporary_folder

_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"


def remove_duplicate_spans(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``.

    Adds ``removed_paragraphs`` and ``removed_spans``, replacing existing columns with those names.
    All rows are kept, even if their text becomes empty, and null text stays null.
    """

    def build_columns(duplicates: Column) -> dict[str, Column]:
        return {
            "text": _remove_spans(duplicates["spans"]),
            "removed_paragraphs": F.coalesce(duplicates["paragraphs"], F.lit(0)).cast(
                "long"
            ),
            "removed_spans": F.coalesce(
                duplicates["spans"], F.array().cast(_SPANS_SCHEMA)
            ),
        }

    return _join_duplicate_spans(
        docs, find_duplicate_spans(docs, **options), build_columns
    )


def deduplicate_text(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``text`` like ``remove_duplicate_spans``, without adding or changing other columns."""
    duplicate_spans = find_duplicate_spans(docs, **options)
    return _join_duplicate_spans(
        docs,
        duplicate_spans,
        lambda duplicates: {"text": _remove_spans(duplicates["spans"])},
    )


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
) -> DataFrame:
    """Return the duplicate ``paragraphs`` count and byte ``spans`` for each affected ``document``.

    Paragraphs (lines) of at least ``min_words`` words are linked if they collide in a MinHash band
    and the exact Jaccard similarity of their ``width``-word shingles is at least ``threshold``. The
    bands are tuned so that a pair at the threshold collides with probability ``recall``. Each
    connected component of paragraphs is kept in its first document and removed from all others.

    Paragraphs can share a quoted passage without being similar overall, so every window of
    ``min_words`` words that occurs verbatim in an earlier document is also removed, even if it
    overlaps a removed paragraph. Only the first occurrence left intact by paragraph removal is kept.

    Duplicates confined to one document, or to rows with the same id and text, are ignored, as are
    null and empty texts. Documents with a null id sort last. Texts may be of any length, other
    columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    matcher = BandMatcher(
        as_ratio(threshold), width, min_words, *tune_bands(threshold, recall)
    )
    with temporary_folder(spark) as work_dir:
        with temporary_folder(spark) as temp_dir:
            duplicates = cluster_units(docs, matcher, temp_dir).filter(
                "document != leader"
            )
            paragraphs = materialise(
                work_dir, duplicates.select("document", "start", "stop")
            )
        windows = find_duplicate_windows(docs, paragraphs, min_words, work_dir)
        spans = paragraphs.withColumn("paragraph", F.col("start")).unionByName(
            windows, allowMissingColumns=True
        )
        per_document = aggregate(
            spans,
            ["document"],
            paragraphs="size(collect_set(paragraph))",
            spans="sort_array(collect_set(struct(start, stop)))",
        )
        return materialise(
            create_scratch_folder(spark),
            per_document.withColumn("spans", F.expr(MERGED_SPANS_SQL)),
        )


def _join_duplicate_spans(
    docs: DataFrame,
    duplicate_spans: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Join duplicate spans to documents, avoiding a shuffle for most documents that have none."""
    candidates, unaffected = split_join_candidates(
        docs, document_key(), duplicate_spans
    )
    passthrough = unaffected.withColumns(
        build_columns(F.lit(None).cast(duplicate_spans.schema))
    )
    return attach(candidates, document_key(), duplicate_spans, build_columns).union(
        passthrough
    )


def _remove_spans(spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"].cast("array<int>"), 0)
    stops = F.array_append(spans["start"].cast("array<int>"), F.octet_length("text"))

    def concat_remaining(text_bytes: Column) -> Column:
        pieces = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.substring(text_bytes, start + 1, stop - start),
        )
        return F.array_join(pieces.cast("array<string>"), "")

    text = F.col("text")
    return F.when(spans.isNull(), text).otherwise(
        let(text.cast("binary"), concat_remaining)
    )
