"""Licence notice detection with a trained paragraph classifier. No Python runs on the executors.

A multinomial logistic regression on word 1- and 2-grams predicts a paragraph's licence family, or
unknown. Its probabilities are calibrated on held-out examples. A prediction is confirmed when the
paragraph also contains most of one of that family's templates. As a notice may wrap across lines,
lines are also joined and classified per sentence and per block.
"""

import zlib
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, add_columns, text
from segmentlab.llm import license_notices
from segmentlab.llm.frames import (
    constant,
    create_literal_table,
    with_derived_columns,
    let,
    materialise,
)
from segmentlab.sources.storage import temporary_folder

UNKNOWN = "unknown"

# Approximate number of training examples per family, and the share of n-grams dropped from each.
EXAMPLES_PER_FAMILY = 400
DROPOUT_PERCENT = 15

# One in HOLDOUT_INTERVAL examples is held out to tune a score scaling factor and an UNKNOWN bias.
HOLDOUT_INTERVAL = 5
FACTORS = [0.5, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0]
UNKNOWN_BIASES = [step / 2 for step in range(-6, 7)]

# Spark map lookups are linear scans, so the weights are hashed into this many small maps.
_WEIGHT_MAPS = 64

# Standalone numbers are not tokens, since a version does not change the family.
_WORD_PATTERN = r"\p{L}+\d*"
_PARAGRAPHS_SQL = r"split(coalesce(text, ''), '\n')"
# A line that is blank apart from comment markers ends a block; final punctuation ends a sentence.
_BLOCK_END_PATTERN = r"^[^\p{L}\d]*$"
_SENTENCE_END_PATTERN = r"[.!?][^\p{L}\d.!?]*$"
_NGRAMS_SQL = (
    "concat(words, transform(words, (word, i) -> concat(word, ' ', get(words, i + 1))))"
)


@dataclass(frozen=True)
class LicenseClassifier:
    """A model with n-gram weights for each of ``families`` (UNKNOWN first) and their templates.

    Only template n-grams are features, so the model size does not depend on the corpus.
    """

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Mapping[str, Sequence[Sequence[str]]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        notices: Sequence[tuple[str, str]] | None = None,
        max_background: int = 3000,
    ) -> "LicenseClassifier":
        """Train on ``notices``, given as (family, text) pairs. Defaults to the built-in notices.

        UNKNOWN is learned from hard negatives, single words from the notices, and a sample of up to
        ``max_background`` paragraphs of ``docs``, excluding those that resemble a template.
        """
        spark = docs.sparkSession
        templates = _ngrams_by_family(spark, notices or license_notices.templates())
        vocabulary = sorted(
            {
                ngram
                for group in templates.values()
                for template in group
                for ngram in template
            }
        )
        families = [UNKNOWN, *sorted(templates)]
        examples = _augment_templates(spark, templates, vocabulary).unionByName(
            _sample_negative_examples(docs, templates, vocabulary, max_background)
        )
        label = (
            F.array_position(constant(families, "array<string>"), F.col("family")) - 1
        )
        is_holdout = F.pmod("draw", F.lit(HOLDOUT_INTERVAL)) == 0
        with temporary_folder(spark) as work_dir:
            labelled = examples.withColumn("label", label.cast("int"))
            dataset = materialise(
                work_dir, labelled.repartition(1).sortWithinPartitions("draw")
            )
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "grams", "features"
            )
            regression = LogisticRegression(
                family="multinomial", regParam=1e-4, standardization=False, maxIter=40
            )
            model = regression.fit(vectorizer.transform(dataset.filter(~is_holdout)))
            weights = dict(
                zip(vocabulary, model.coefficientMatrix.toArray().T.tolist())
            )
            uncalibrated = cls(
                families, model.interceptVector.toArray().tolist(), weights, templates
            )
            return uncalibrated._calibrated(dataset.filter(is_holdout))

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = 0.5,
        min_containment: float = 0.7,
    ) -> DataFrame:
        """Add ``findings``, ``licenses`` and ``license`` to each document, without a shuffle.

        A finding is a paragraph (one line) whose predicted family reaches ``min_probability``. It
        is confirmed if the paragraph contains at least ``min_containment`` of the n-grams of one of
        that family's templates. ``licenses`` lists the confirmed families. ``license`` is the most
        probable of them, with ties broken by text order, or UNKNOWN if there are none.

        Sentences that wrap across lines are also classified as a whole, as is each block between
        blank lines. Their containment also applies to their lines' findings of the same family. A
        confirmed sentence without such a finding is reported at its first line that has a feature.

        Every paragraph is classified, regardless of text length. A null or empty text has no
        findings. Other nulls, duplicate rows and empty tables pass through, and existing columns
        with the three output names are replaced.
        """
        templates = constant(self.templates, "map<string, array<array<string>>>")
        families = constant(self.families, "array<string>")

        def build_finding(
            line_number: Column, ngrams: Column, probabilities: Column
        ) -> Column:
            probability = F.array_max(probabilities)
            family = F.element_at(
                families, F.array_position(probabilities, probability).cast("int")
            )
            finding = let(
                _best_containment(templates[family], ngrams),
                lambda containment: F.struct(
                    line_number.alias("paragraph"),
                    family.alias("family"),
                    probability.alias("probability"),
                    containment.alias("containment"),
                    (containment >= min_containment).alias("confirmed"),
                ),
            )
            return F.when(
                (family != UNKNOWN) & (probability >= min_probability), finding
            )

        def classify(passage: Column) -> Column:
            line_number = passage["number"]
            ngrams = passage["grams"]
            return let(
                _softmax(self._scores(ngrams)),
                lambda probs: build_finding(line_number, ngrams, probs),
            )

        def scan_sentence(sentence: Column) -> Column:
            findings = F.array_compact(F.transform(sentence["parts"], classify))
            sentence_finding = F.when(sentence["joined"], classify(sentence))
            return let(
                sentence_finding,
                lambda parent: let(
                    _apply_parent_containment(findings, parent),
                    lambda updated: _append_parent_finding(updated, parent),
                ),
            )

        def scan_block(block: Column) -> Column:
            findings = F.flatten(F.transform(block["parts"], scan_sentence))
            return let(
                F.when(block["joined"], classify(block)),
                lambda parent: _apply_parent_containment(findings, parent),
            )

        def build_output_columns(findings: Column) -> dict[str, Column]:
            confirmed = F.filter(findings, lambda finding: finding["confirmed"])
            max_probability = F.array_max(confirmed["probability"])
            best_position = F.array_position(
                confirmed["probability"], max_probability
            ).cast("int")
            return {
                "license": F.coalesce(
                    F.get(confirmed["family"], best_position - 1), F.lit(UNKNOWN)
                ),
                "licenses": F.array_sort(F.array_distinct(confirmed["family"])),
                "findings": findings,
            }

        blocks = F.expr(_split_blocks_sql(self.weights))
        return with_derived_columns(
            docs, F.flatten(F.transform(blocks, scan_block)), build_output_columns
        )

    def _scores(self, ngrams: Column) -> Column:
        buckets = [{} for _ in range(_WEIGHT_MAPS)]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % _WEIGHT_MAPS][ngram] = [
                round(x, 4) for x in weights
            ]
        weight_lookup = constant(buckets, "array<map<string, array<double>>>")

        def add_weights(scores: Column, ngram: Column) -> Column:
            weights = weight_lookup[
                (F.crc32(ngram.cast("binary")) % _WEIGHT_MAPS).cast("int")
            ][ngram]
            return F.zip_with(scores, weights, lambda score, weight: score + weight)

        return F.aggregate(
            ngrams, constant(self.intercepts, "array<double>"), add_weights
        )

    def _calibrated(self, holdout: DataFrame) -> "LicenseClassifier":
        """Grid search the scaling factor and UNKNOWN bias that minimise held-out log loss."""
        grid = [
            {"factor": factor, "bias": bias}
            for factor in FACTORS
            for bias in UNKNOWN_BIASES
        ]
        scored = holdout.select("label", self._scores(F.col("grams")).alias("scores"))
        grid_col = constant(grid, "array<struct<factor double, bias double>>")
        trials = scored.select("*", F.inline(grid_col))
        scores = F.expr(
            "transform(scores, (it, i) -> factor * it + if(i = 0, bias, 0))"
        )
        losses = trials.withColumn("loss", -F.log(_softmax(scores)[F.col("label")]))
        mean_losses = aggregate(losses, ["factor", "bias"], loss="avg(loss)")
        factor, bias, _ = mean_losses.orderBy("loss", "factor", "bias").first()
        unknown_intercept, *other_intercepts = (factor * x for x in self.intercepts)
        weights = {
            ngram: [factor * x for x in row] for ngram, row in self.weights.items()
        }
        return replace(
            self,
            intercepts=[unknown_intercept + bias, *other_intercepts],
            weights=weights,
        )


def _apply_parent_containment(findings: Column, parent: Column) -> Column:
    """Raise each finding's containment to that of the ``parent`` passage if their families match.

    Related families share most of their wording, so containment alone would confirm a wrong one.
    """

    def update_finding(finding: Column) -> Column:
        should_update = (finding["family"] == parent["family"]) & (
            finding["containment"] < parent["containment"]
        )
        updated = finding.withField("containment", parent["containment"])
        return F.when(
            should_update, updated.withField("confirmed", parent["confirmed"])
        ).otherwise(finding)

    return F.transform(findings, update_finding)


def _append_parent_finding(findings: Column, parent: Column) -> Column:
    """Prepend the ``parent`` finding if it is confirmed and its family is not in ``findings``."""
    confirms_new_family = parent["confirmed"] & ~F.array_contains(
        findings["family"], parent["family"]
    )
    return F.when(confirms_new_family, F.array_prepend(findings, parent)).otherwise(
        findings
    )


def _split_blocks_sql(vocabulary: Collection[str]) -> str:
    """Build SQL that splits a text into blocks, sentences and lines, nested through ``parts``.

    Each has its features in ``grams`` and the ``number`` of its first line that has a feature.
    Those without features are dropped.
    """
    line = "named_struct('number', sentence.start + i, 'grams', grams)"
    features = "slice(features, sentence.start + 1, sentence.size)"
    lines = (
        f"filter(transform({features}, (grams, i) -> {line}), it -> size(it.grams) > 0)"
    )
    sentences = _split_passages_sql(
        "sentence",
        "block.start",
        "block.size",
        _SENTENCE_END_PATTERN,
        lines,
        vocabulary,
    )
    blocks = _split_passages_sql(
        "block", "0", "size(lines)", _BLOCK_END_PATTERN, sentences, vocabulary
    )
    guarded_blocks = f"if(exists(features, it -> size(it) > 0), {blocks}, array())"
    line_features = (
        f"transform(lines, line -> {_extract_features_sql('line', vocabulary)})"
    )
    return _let_sql(
        "lines", _PARAGRAPHS_SQL, _let_sql("features", line_features, guarded_blocks)
    )


def _split_passages_sql(
    name: str,
    start: str,
    size: str,
    end_pattern: str,
    parts: str,
    vocabulary: Collection[str],
) -> str:
    """Build SQL that splits a range of ``lines`` after each match of ``end_pattern``.

    The ``parts`` expression can reference each passage's ``start`` and ``size`` through ``name``.
    """
    stop = f"{start} + {size}"
    is_boundary = f"n = {stop} OR lines[n - 1] RLIKE {text(end_pattern)}"
    bounds = f"array_prepend(filter(sequence({start} + 1, {stop}), n -> {is_boundary}), {start})"
    span = "named_struct('start', bounds[i], 'size', n - bounds[i])"
    spans = _let_sql(
        "bounds", bounds, f"transform(slice(bounds, 2, size(bounds)), (n, i) -> {span})"
    )
    unwrapped = f"array_join(slice(lines, {name}.start + 1, {name}.size), ' ')"
    ngrams = f"if({name}.size > 1, {_extract_features_sql(unwrapped, vocabulary)}, parts[0].grams)"
    fields = f"'number', parts[0].number, 'joined', {name}.size > 1, 'grams', {ngrams}"
    passage = f"if(size(parts) > 0, named_struct({fields}, 'parts', parts), NULL)"
    return f"array_compact(transform({spans}, {name} -> {_let_sql('parts', parts, passage)}))"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_features_sql(paragraph: str, vocabulary: Collection[str]) -> str:
    """Build SQL for the distinct n-grams of a paragraph that are in the vocabulary.

    Every vocabulary bigram contains a vocabulary unigram, so paragraphs without one are skipped.
    """
    unigrams = ", ".join(text(ngram) for ngram in vocabulary if " " not in ngram)
    features = f"array_distinct(filter({_NGRAMS_SQL}, it -> it IN ({', '.join(map(text, vocabulary))})))"
    return _bind_words_sql(
        paragraph, f"if(exists(words, it -> it IN ({unigrams})), {features}, array())"
    )


def _bind_words_sql(paragraph: str, body: str) -> str:
    """Build SQL that binds ``words`` to the paragraph's lowercase tokens in ``body``."""
    normalised = f"replace(lower({paragraph}), 'licenc', 'licens')"
    return f"transform(array(regexp_extract_all({normalised}, {text(_WORD_PATTERN)}, 0)), words -> {body})[0]"


def _softmax(scores: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_score: F.transform(values, lambda x: F.exp(x - max_score)),
        )

    def normalise(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(total, lambda total: F.transform(values, lambda x: x / total))

    return let(let(scores, exponentiate), normalise)


def _best_containment(templates: Column, ngrams: Column) -> Column:
    containments = F.transform(
        templates,
        lambda template: F.size(F.array_intersect(template, ngrams)) / F.size(template),
    )
    return F.array_max(containments)


def _ngrams_by_family(
    spark: SparkSession, notices: Sequence[tuple[str, str]]
) -> dict[str, list[list[str]]]:
    """Tokenise each notice like the corpus, dropping n-grams that contain only stop words."""
    rows = [{"family": family, "text": text} for family, text in notices]
    notices_df = create_literal_table(spark, rows, "family string, text string")
    stop_words = set(license_notices.STOP_WORDS)
    by_family = defaultdict(list)
    for family, ngrams in notices_df.selectExpr(
        "family", _bind_words_sql("text", _NGRAMS_SQL)
    ).collect():
        if features := {
            ngram
            for ngram in ngrams
            if ngram and not stop_words.issuperset(ngram.split())
        }:
            by_family[family].append(sorted(features))
    return dict(by_family)


def _augment_templates(
    spark: SparkSession, templates: Mapping, vocabulary: Sequence[str]
) -> DataFrame:
    """Generate examples by n-gram dropout, with ``family``, ``grams`` and a random ``draw``."""
    sentences = [(UNKNOWN, sentence) for sentence in license_notices.HARD_NEGATIVES]
    hard_negatives = _ngrams_by_family(spark, sentences)[UNKNOWN]
    groups = [
        *templates.items(),
        (UNKNOWN, [sorted(set(ngrams) & set(vocabulary)) for ngrams in hard_negatives]),
        (UNKNOWN, [[ngram] for ngram in vocabulary if " " not in ngram]),
    ]
    rows = [
        {
            "family": family,
            "grams": ngrams,
            "copies": 1 + EXAMPLES_PER_FAMILY // len(group),
        }
        for family, group in groups
        for ngrams in group
    ]
    originals = create_literal_table(
        spark, rows, "family string, grams array<string>, copies int"
    )
    copies = add_columns(originals, copy="explode(sequence(1, copies))")
    hashed = add_columns(copies, draw="xxhash64(family, grams, copy)")
    dropout_sql = f"filter(grams, it -> pmod(xxhash64(draw, it), 100) >= {DROPOUT_PERCENT}) AS grams"
    return hashed.selectExpr("family", dropout_sql, "draw").filter("size(grams) > 0")


def _sample_negative_examples(
    docs: DataFrame, templates: Mapping, vocabulary: Sequence[str], limit: int
) -> DataFrame:
    """Sample corpus paragraphs that do not resemble a template, labelled UNKNOWN."""
    # Downsample first, or every task would send its top ``limit`` rows to a single task.
    sampled_docs = docs.filter(
        f"pmod(xxhash64(doc_id), {1 + docs.count() // limit}) = 0"
    )
    paragraphs = sampled_docs.selectExpr(
        f"explode({_PARAGRAPHS_SQL}) AS paragraph", "doc_id"
    )
    sample = (
        add_columns(paragraphs, draw="xxhash64(doc_id, paragraph)")
        .orderBy("draw")
        .limit(limit)
    )
    examples = sample.selectExpr(
        "draw", f"{_extract_features_sql('paragraph', vocabulary)} AS grams"
    )
    all_templates = constant(sum(templates.values(), []), "array<array<string>>")

    def is_negative_example(ngrams: Column) -> Column:
        return (F.size(ngrams) < 2) | (_best_containment(all_templates, ngrams) < 0.5)

    return examples.filter(let(F.col("grams"), is_negative_example)).withColumn(
        "family", F.lit(UNKNOWN)
    )
