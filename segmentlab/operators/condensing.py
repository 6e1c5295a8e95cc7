"""Distributed QR factorization for regression: reduce each sample, of any size, to a ``Design``."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import quoted
from segmentlab.operators.columns import nan_to_null_expressions
from segmentlab.operators.encoding import Term, polynomial_terms
from segmentlab.operators.regression import Design
from segmentlab.operators.significance import group_moments
from segmentlab.operators.skew import LANE, add_partition_bucket

# Above this many indicator combinations, fall back to row-level factorization.
MAX_COMBINATIONS = 50_000


def condense_measures(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    samples: Mapping[str, Column],
    degree: int = 1,
    powers: bool = True,
) -> dict[str, Design]:
    """Build a ``Design`` for each sample, defined by a row predicate, in a single scan.

    Samples may overlap. Rows with a missing feature or target are excluded. Each task factorizes
    its own rows, and the factors are merged by tree reduction (TSQR; Demmel et al., 2012).
    """
    terms = polynomial_terms(features, degree, powers)
    factors = _compute_qr_factors(
        _select_complete_rows(df, features, target, _sample_indices(samples)),
        features,
        terms,
    )
    return {name: Design(terms, *factors.get(i)) for i, name in enumerate(samples)}


def build_group_designs(
    df: DataFrame, features: Sequence[str], target: str, group: Column
) -> dict[int, Design]:
    """Build a linear ``Design`` per ``group``, a low-cardinality integer, in ascending order."""
    terms = polynomial_terms(features, 1)
    factors = _compute_qr_factors(
        _select_complete_rows(df, features, target, F.array(group)), features, terms
    )
    return {
        group_id: Design(terms, *factors.get(group_id))
        for group_id in sorted(factors.samples)
    }


def condense_indicators(
    df: DataFrame,
    indicators: Sequence[str],
    target: str,
    samples: Mapping[str, Column],
    degree: int = 1,
) -> dict[str, Design]:
    """Variant of ``condense_measures`` for binary features, which have few distinct combinations.

    One aggregation computes the count, mean and variance of the target for each combination, so
    interaction terms are evaluated once per combination instead of once per row.
    """
    terms = polynomial_terms(indicators, degree, powers=False)
    positions = [[indicators.index(name) for name in term] for term in terms]
    complete_df = _select_complete_rows(
        df, indicators, target, _sample_indices(samples)
    )
    group_keys = complete_df.columns[:-1]
    moment_rows = group_moments(complete_df, "target", group_keys).take(
        MAX_COMBINATIONS + 1
    )
    if len(moment_rows) > MAX_COMBINATIONS:
        return condense_measures(df, indicators, target, samples, degree, powers=False)

    moments = np.array(sorted(moment_rows), float).reshape(
        len(moment_rows), len(group_keys) + 3
    )
    factors = _QRAccumulator(len(terms) + 1)
    for i in range(len(samples)):
        sample_moments = moments[moments[:, len(indicators)] == i]
        n, mean, variance = sample_moments[:, -3:].T
        residual_row = np.append(np.zeros(len(terms)), math.sqrt(n @ variance))
        weighted_rows = np.sqrt(n)[:, None] * _expand_terms(
            sample_moments, positions, mean
        )
        factors.add(i, int(n.sum()), np.vstack([weighted_rows, residual_row]))
    return {name: Design(terms, *factors.get(i)) for i, name in enumerate(samples)}


class _QRAccumulator:
    """A running row count and QR factor for each sample."""

    def __init__(self, width: int):
        self.width, self.samples = width, {}

    def get(self, sample: int) -> tuple[int, np.ndarray]:
        return self.samples.get(sample, (0, np.zeros((self.width, self.width))))

    def add(self, sample: int, n: int, rows: np.ndarray) -> None:
        count, factor = self.get(sample)
        self.samples[sample] = count + n, np.linalg.qr(np.vstack([factor, rows]), "r")

    def add_records(self, records: pa.RecordBatch | pa.Table) -> None:
        for record in records.to_pylist():
            self.add(
                record["sample"],
                record["n"],
                np.reshape(record["factor"], (self.width, -1)),
            )

    def records(self) -> Iterator[pa.RecordBatch]:
        for sample, (n, factor) in self.samples.items():
            yield pa.record_batch(
                {"sample": [sample], "n": [n], "factor": [factor.ravel()]}
            )


def _sample_indices(samples: Mapping[str, Column]) -> Column:
    """Return an array with the index of each sample a row belongs to, and null for the others."""
    return F.array(
        *(F.when(predicate, i) for i, predicate in enumerate(samples.values()))
    )


def _select_complete_rows(
    df: DataFrame, features: Sequence[str], target: str, samples: Column
) -> DataFrame:
    """Explode complete rows by sample, selecting features, sample index and target as doubles."""
    exprs = nan_to_null_expressions(df)
    is_complete = " AND ".join(
        f"{exprs[name]} IS NOT NULL" for name in (*features, target)
    )
    feature_columns = [
        F.expr(f"double({quoted(name)}) AS x{i}") for i, name in enumerate(features)
    ]
    sample = F.explode(samples.cast("array<double>")).alias("sample")
    exploded_df = df.filter(is_complete).select(
        *feature_columns, sample, F.expr(f"double({quoted(target)}) AS target")
    )
    return exploded_df.filter("sample IS NOT NULL")


def _compute_qr_factors(
    df: DataFrame, features: Sequence[str], terms: Sequence[Term]
) -> _QRAccumulator:
    positions = [[features.index(name) for name in term] for term in terms]
    schema = "sample bigint, n bigint, factor array<double>"
    bucketed_df = add_partition_bucket(
        df.mapInArrow(partial(_factor_rows, positions), schema)
    ).repartition(LANE)
    factors = _QRAccumulator(len(terms) + 1)
    factors.add_records(
        bucketed_df.mapInArrow(partial(_merge_factors, factors.width), schema).toArrow()
    )
    return factors


def _expand_terms(
    block: np.ndarray, positions: list[list[int]], target: np.ndarray
) -> np.ndarray:
    """Build a matrix with one column product per entry of ``positions``, followed by the target."""
    columns = np.ascontiguousarray(block.T)
    return np.stack([*(columns[term].prod(axis=0) for term in positions), target]).T


def _factor_rows(
    positions: list[list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    factors = _QRAccumulator(len(positions) + 1)
    for batch in batches:
        block = batch.to_tensor().to_numpy()
        for sample in np.unique(block[:, -2]):
            sample_rows = block[block[:, -2] == sample]
            factors.add(
                int(sample),
                len(sample_rows),
                _expand_terms(sample_rows, positions, sample_rows[:, -1]),
            )
    return factors.records()


def _merge_factors(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    factors = _QRAccumulator(width)
    for batch in batches:
        factors.add_records(batch)
    return factors.records()
