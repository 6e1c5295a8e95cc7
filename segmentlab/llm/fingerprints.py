"""Document fingerprinting with closed syncmers, using only Spark SQL expressions.

A word k-gram is a closed syncmer if its minimum s-gram, by hash, is the first or the last one.
Selection depends only on the k-gram itself, so an edit elsewhere cannot add or remove an anchor.
About 2 in k - s + 1 k-grams are selected, including at least one of any k - s consecutive ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate
from segmentlab.llm.frames import let

# Thai, Lao, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
_WORD_PATTERN = rf"[^\x00-\x20{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"


def anchors(text: Column, k: int = 5, s: int = 1) -> Column:
    """Return a text's closed syncmers in order, as structs of word ``position`` and ``hash``.

    Case and whitespace are ignored. A text too short to have a syncmer gets one anchor covering
    all its words. A null or blank text gets none.
    """
    if not 0 < s < k:
        raise ValueError(
            "the inner runs must be shorter than the syncmers, and not empty"
        )

    def make_anchor(position: Column, value: Column) -> Column:
        return F.struct(position.alias("position"), value.alias("hash"))

    def extract_anchors(words: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return F.xxhash64(*(words[start + offset] for offset in range(length)))

        def ngram_starts(length: int) -> Column:
            return F.sequence(F.lit(0), F.size(words) - length)

        def find_syncmers(sgram_hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                hashes = [sgram_hashes[start + offset] for offset in range(k - s + 1)]
                return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

            return F.filter(ngram_starts(k), is_closed_syncmer)

        def build_anchors(starts: Column) -> Column:
            syncmers = F.transform(
                starts, lambda start: make_anchor(start, hash_ngram(start, k))
            )
            fallback = F.transform(
                F.slice(words, 1, 1), lambda _, i: make_anchor(i, F.xxhash64(words))
            )
            return F.when(F.size(starts) > 0, syncmers).otherwise(fallback)

        sgram_hashes = (
            words
            if s == 1
            else F.transform(ngram_starts(s), lambda start: hash_ngram(start, s))
        )
        return let(
            F.when(F.size(words) >= k, let(sgram_hashes, find_syncmers)), build_anchors
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return let(F.transform(words, lambda word: F.xxhash64(word)), extract_anchors)


def format_anchors(anchor_array: Column) -> Column:
    """Concatenate the first eight hexadecimal digits of each anchor's hash, in order."""

    def hex_prefix(value: Column) -> Column:
        return F.lpad(F.hex(F.shiftrightunsigned(value, 32)), 8, "0")

    return F.array_join(F.transform(anchor_array["hash"], hex_prefix), "")


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two anchor arrays, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def with_anchors(docs: DataFrame, k: int = 5, s: int = 1) -> DataFrame:
    """Add or replace the column ``anchors``.

    Each text is processed in full, independently and without a shuffle, so identical texts get
    identical anchors, and null ids, duplicate rows and empty tables pass through. If several
    s-grams tie for the minimum, the k-gram is closed when one of them is first or last.
    """
    return docs.withColumn("anchors", anchors(F.col("text"), k, s))


def align_documents(anchored_docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Locate the matching passages for each given pair of ``doc_id`` and ``other_id``.

    The anchors of a copied passage share one word offset between the two documents. Return a row
    per such ``shift``, with ``n_anchors`` and their ``first`` and ``last`` position in ``doc_id``.
    The n-th occurrence of an anchor joins only to the n-th, so repetition causes no join fan-out.
    """
    pair_keys = ["doc_id", "other_id"]
    distinct_pairs = pairs.select(*pair_keys).distinct()

    def explode_anchors(id_col: str, position_col: str) -> DataFrame:
        joined = distinct_pairs.join(
            anchored_docs.select(F.col("doc_id").alias(id_col), "anchors"), id_col
        )
        rows = joined.select(*pair_keys, F.inline("anchors")).distinct()
        occurrence = F.row_number().over(
            Window.partitionBy(*pair_keys, "hash").orderBy("position")
        )
        return rows.withColumn("occurrence", occurrence).withColumnRenamed(
            "position", position_col
        )

    matched = explode_anchors("doc_id", "here").join(
        explode_anchors("other_id", "there"), [*pair_keys, "hash", "occurrence"]
    )
    with_shift = matched.withColumn("shift", F.col("there") - F.col("here"))
    aggregations = {"n_anchors": "count(*)", "first": "min(here)", "last": "max(here)"}
    return aggregate(with_shift, [*pair_keys, "shift"], **aggregations)
