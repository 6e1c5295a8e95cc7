"""Language identification with support for multilingual documents.

Each language is a distribution of hashed letter n-grams, and a document is a mixture in which every
word comes from one of them. Expectation-maximisation (EM) estimates the mixture weights. Additional
languages are included only if they raise the likelihood by more than a penalty. An extra component
is uniform over all n-grams, and absorbs scripts and noise that no language explains.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentlab.llm.frames import with_struct_fields
from segmentlab.llm.ragged import Ragged, concat_ranges, to_struct_array
from segmentlab.llm.tasks import SLICE_VALUES, map_slices, prepare_workers
from segmentlab.sources.storage import generate_unique_name

UNDETERMINED = "und"

# Each language uses four bytes per bucket, or 1 MB in total.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS

# The fraction of a language's probability mass spread uniformly over all n-grams, seen or not.
SMOOTHING = 0.01

# Longer letter sequences, as in scripts without spaces, are split into several words.
MAX_WORD_LETTERS = 16

# Cap on one word's log-likelihood ratio, because names and loanwords appear in any language.
WORD_EVIDENCE = 12

# EM iterations from uniform weights, and after pruning the lower-weighted languages.
INITIAL_ITERATIONS = 8
REFIT_ITERATIONS = 2

_PREDICTION_SCHEMA = "lang_pred string, score double, languages map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier that stores the log-probability of each n-gram bucket per language.

    A document's mixture can have any number of components. Each must increase its log-likelihood
    by at least ``penalty``, plus ``penalty_per_word`` for every word.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 5.0
    penalty_per_word: float = 0.05

    @classmethod
    def fit(cls, labelled_docs: DataFrame, max_languages: int = 200) -> "LanguageModel":
        """Fit the model from ``text`` n-gram counts per ``lang``, skipping rows missing either.

        Raise ValueError for more than ``max_languages`` labels, which bounds the model size.
        """
        prepare_workers(labelled_docs.sparkSession)
        training_df = labelled_docs.select("lang", "text").filter("lang IS NOT NULL")
        if training_df.select("lang").distinct().count() > max_languages:
            raise ValueError(f"there are more than {max_languages} languages")
        partial_counts = training_df.mapInArrow(
            _count_ngrams, "lang string, bucket long, n long"
        )
        bucket_counts = partial_counts.groupBy("lang", "bucket").agg(
            F.sum("n").alias("n")
        )
        histogram_expr = F.collect_list(F.struct("bucket", "n")).alias("tally")
        histograms = (
            bucket_counts.groupBy("lang").agg(histogram_expr).toArrow().sort_by("lang")
        )

        probabilities = np.full(
            (histograms.num_rows, BUCKETS), SMOOTHING / BUCKETS, np.float32
        )
        for row, entries in zip(probabilities, histograms["tally"]):
            buckets, counts = map(np.asarray, entries.values.flatten())
            row[buckets] += (1 - SMOOTHING) * counts / counts.sum()
        return cls(tuple(histograms["lang"].to_pylist()), np.log(probabilities))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its word fraction as ``score``, and all fractions as ``languages``.

        Only ``text`` is read, in full and row by row, so other nulls, duplicate rows and empty
        tables pass through. A text that is null or has no letters gets UNDETERMINED and 0, as does
        every text if the model has no languages. Ties are broken by likelihood, then by language
        name. Existing columns with the three names are replaced.
        """
        return with_struct_fields(
            docs, map_slices(docs.sparkSession, "text", self.infer, _PREDICTION_SCHEMA)
        )

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows where a known language scores at least ``min_score``; add no columns."""
        temp_col = generate_unique_name()
        scored_docs = docs.withColumn(
            temp_col,
            map_slices(docs.sparkSession, "text", self.infer, _PREDICTION_SCHEMA),
        )
        prediction = F.col(temp_col)
        is_recognised = (prediction["lang_pred"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )
        return scored_docs.filter(is_recognised).drop(temp_col)

    def infer(self, texts: Ragged) -> pa.Array:
        """Return the ``identify`` columns for a batch of texts as a struct array."""
        labels = np.array([*self.languages, UNDETERMINED])
        weights = np.zeros((len(texts), len(labels)))
        predicted = np.full(len(texts), len(self.languages))
        letters = _extract_letters(texts)
        non_empty = np.flatnonzero(letters.sizes)
        if self.languages and len(non_empty):
            word_starts = _find_word_starts(letters.values)
            text_starts = np.searchsorted(word_starts, letters.bounds[non_empty])
            mixture, component_scores = self._mix(
                self._word_likelihoods(letters.values, word_starts), text_starts
            )
            weights[non_empty, :-1] = np.minimum(mixture[:-1].T, 1)
            predicted[non_empty] = np.lexsort(
                (-component_scores[:-1], -mixture[:-1]), axis=0
            )[0]
        rows, cols = np.nonzero(weights)
        offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
        return to_struct_array(
            lang_pred=labels[predicted],
            score=weights.max(axis=1),
            languages=pa.MapArray.from_arrays(
                offsets, labels[cols], weights[rows, cols]
            ),
        )

    def _word_likelihoods(
        self, letters: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return log-likelihoods by component and word, relative to each word's best component."""
        ngrams = _hash_ngrams(letters)
        language_scores = [
            np.add.reduceat(row.take(ngrams).sum(0), word_starts)
            for row in self.log_probabilities
        ]
        noise_scores = (
            -np.log(BUCKETS) * len(ngrams) * np.diff(word_starts, append=len(letters))
        )
        # Average over the n-gram orders: they overlap, so a sum would count each letter repeatedly.
        log_likelihoods = np.array([*language_scores, noise_scores], np.float32) / len(
            ngrams
        )
        return np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -WORD_EVIDENCE)

    def _mix(
        self, log_likelihoods: np.ndarray, text_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best mixture weights and standalone log-likelihoods, by component and text."""
        component_scores = np.add.reduceat(log_likelihoods, text_starts, axis=1)
        best_weights = np.eye(len(component_scores), dtype=np.float32)[
            :, component_scores.argmax(axis=0)
        ]
        best_score = component_scores.max(axis=0)

        words = _WordLikelihoods(np.exp(log_likelihoods), text_starts)
        full_weights = words.estimate(
            np.ones_like(component_scores), INITIAL_ITERATIONS
        )
        rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
        component_penalty = self.penalty + self.penalty_per_word * words.counts
        n_active = np.count_nonzero(full_weights, axis=0)
        for k in range(2, len(component_scores) + 1):
            # Stop early: log-likelihoods are at most 0, and zero-weight components add nothing.
            if not np.any(
                (k <= n_active) & (best_score < -(k - 1) * component_penalty)
            ):
                break
            weights = words.estimate(
                np.where(rank < k, full_weights, 0), REFIT_ITERATIONS
            )
            penalised_score = (
                words.log_likelihood(weights) - (k - 1) * component_penalty
            )
            best_weights = np.where(penalised_score > best_score, weights, best_weights)
            best_score = np.maximum(penalised_score, best_score)
        return best_weights, component_scores


class _WordLikelihoods:
    """The likelihood of each word under each component, and the index of each text's first word."""

    def __init__(self, likelihoods: np.ndarray, text_starts: np.ndarray):
        self.likelihoods = likelihoods
        self.firsts = text_starts
        self.counts = np.diff(text_starts, append=likelihoods.shape[1])

    def estimate(self, weights: np.ndarray, iterations: int) -> np.ndarray:
        """Refine each text's mixture weights by expectation-maximisation."""
        for _ in range(iterations):
            responsibilities = self._joint(weights)
            responsibilities /= responsibilities.sum(axis=0)
            expected_counts = np.add.reduceat(responsibilities, self.firsts, axis=1)
            # Zero out negligible counts to keep later products out of the slow subnormal range.
            expected_counts[expected_counts < 1e-6] = 0
            weights = expected_counts / expected_counts.sum(axis=0)
        return weights

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's log-likelihood under its mixture weights."""
        return np.add.reduceat(np.log(self._joint(weights).sum(axis=0)), self.firsts)

    def _joint(self, weights: np.ndarray) -> np.ndarray:
        return np.repeat(weights, self.counts, axis=1) * self.likelihoods


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(ch.lower()[0]) if ch.isalpha() else 0 for ch in characters], np.uint32
    )


def _extract_letters(texts: Ragged) -> Ragged:
    """Extract each text's letter sequences as lowercase code points, each terminated by one 0."""
    strings = [text + " " for text in texts.to_strings()]
    codes = _build_lowercase_table().take(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    )
    keep_mask = codes > 0
    keep_mask[1:] |= codes[:-1] > 0
    indices = np.flatnonzero(keep_mask)
    return Ragged(
        codes[indices], np.searchsorted(indices, np.cumsum([0, *map(len, strings)]))
    )


def _find_word_starts(letters: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(letters == 0)
    starts = np.concatenate([[0], ends[:-1] + 1])
    return concat_ranges(
        starts, -((starts - ends) // MAX_WORD_LETTERS), MAX_WORD_LETTERS
    )


def _hash_ngrams(letters: np.ndarray) -> np.ndarray:
    """Hash the 1-, 2- and 3-gram ending at each position into buckets. None spans two words."""
    multiplier = np.uint32(0x9E3779B1)
    previous = np.roll(letters, 1)
    hashes = np.zeros_like(letters)
    buckets = np.empty((3, len(letters)), np.intp)
    for order, symbols in enumerate(
        [letters, previous, np.roll(letters, 2) * (previous > 0)]
    ):
        hashes = ((hashes ^ (hashes >> 15)) + symbols + 1) * multiplier
        buckets[order] = hashes >> (32 - BUCKET_BITS)
    return buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = Ragged.from_arrow(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for text_slice in texts.slices(SLICE_VALUES):
                buckets = _hash_ngrams(_extract_letters(text_slice).values).ravel()
                totals[language.as_py()] += np.bincount(buckets, minlength=BUCKETS)
    for language, counts in totals.items():
        seen_buckets = np.flatnonzero(counts)
        labels = pa.repeat(language, len(seen_buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": seen_buckets, "n": counts[seen_buckets]}
        )
