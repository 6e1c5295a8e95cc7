"""Test the correlation and statistical significance operators."""

from math import nan

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmentlab.functions.probability import correlation_p_value, f_p_value
from segmentlab.operators.correlation import (
    compute_correlation_matrix,
    merge_moments,
    pair_moments,
    rank_by_correlation,
)
from segmentlab.operators.significance import one_way_anova, pearson_test
from tests.support.truth import close


@pytest.fixture(scope="module")
def gappy():
    """Return data with missing values.

    Where ``rare`` is present, ``step`` is constant and ``far`` has a large offset.
    """
    rng, n = np.random.default_rng(4), 3_000
    base = rng.normal(size=n)
    has_rare = rng.random(n) < 0.02
    return pd.DataFrame(
        {
            "base": np.where(rng.random(n) < 0.1, nan, base),
            "offset": 1e6 + base + rng.normal(size=n),
            "rare": np.where(has_rare, base + rng.normal(size=n), nan),
            "step": np.where(has_rare, 0.1, 0.7),
            "far": base + 1e6 * has_rare,
            "constant": 0.3,
            "void": nan,
        }
    )


def test_correlation_matrix_uses_pairwise_complete_rows(spark, configure, gappy):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    df = spark.createDataFrame(pa.table(gappy)).repartition(3)
    rows = compute_correlation_matrix(df, list(gappy)).collect()
    assert len(rows) == 49
    for row in rows:
        complete = gappy[[row.column_a, row.column_b]].dropna()
        r = (
            close(np.corrcoef(complete.T)[0, 1], 1e-10)
            if complete.nunique().min() > 1
            else None
        )
        assert (row.n, row.r) == (len(complete), r)


def test_merged_moments_match_full_data_moments(spark, gappy):
    df = spark.createDataFrame(pa.table(gappy.assign(part=gappy.index % 7)))
    pairs = [("base", "rare"), ("step", "rare"), ("constant", "offset")]
    merged_df = merge_moments(pair_moments(df, pairs, ["part"]), ["x", "y"])
    expected_df = pair_moments(df, pairs).select(merged_df.columns)
    for actual, expected in zip(
        sorted(merged_df.collect()), sorted(expected_df.collect()), strict=True
    ):
        assert actual[2:] == close(expected[2:], abs=0)


def test_ranking_breaks_ties_by_name_and_sorts_nulls_last(table):
    df = table(
        "y int, minus int, weak int, flat int",
        (1, -1, 1, 0),
        (2, -2, 3, 0),
        (3, -3, 2, 0),
    )
    assert rank_by_correlation(df, df.columns, "y").collect() == [
        ("minus", 3, close(1), 1),
        ("y", 3, close(1), 2),
        ("weak", 3, close(0.5), 3),
        ("flat", 3, None, 4),
    ]


def test_pearson_matches_hand_computed_values(table):
    rows = [
        (1, 1, 0.1, 0.1, 1),
        (2, 3, 0.1, 0.4, 2),
        (3, 2, 0.1, 0.7, None),
        (4, 4, 0.1, 1.0, nan),
    ]
    df = table("x int, y int, flat double, line double, short double", *rows)
    results_df = pearson_test(df, [("x", name) for name in df.columns[1:]])
    assert {row.y: row[2:] for row in results_df.collect()} == {
        "y": (4, close(0.8), close(0.8), close(0.5), close(0.2), False),
        "line": (4, 1, close(0.3), close(-0.2), 0, True),
        "flat": (4, None, None, None, None, None),
        "short": (2, None, None, None, None, None),
    }


def test_anova_matches_hand_computed_values(table):
    cases = {
        "usual": [[1, 2, 3], [2, 3, 4], [5, 6, 7]],
        "one group": [[1, 2, nan]],
        "no spread": [[0.1, 0.1, 0.1], [0.7]],
        "equal means": [[1, 3], [0, 4]],
    }
    rows = [
        (case, i, x)
        for case in cases
        for i, values in enumerate(cases[case])
        for x in values
    ]
    df = table("name string, level int, x double", *rows, ("usual", None, 99))
    expected = {
        "usual": (9, 3, close(13), close(0.006591796875), True),
        "one group": (2, 1, None, None, None),
        "no spread": (4, 2, None, None, None),
        "equal means": (4, 2, 0, 1, False),
    }
    results_df = one_way_anova(df, "x", "level", ["name"])
    assert {row.name: row[1:] for row in results_df.collect()} == expected
    assert one_way_anova(df.where("name = 'usual'"), "x", "level").collect() == [
        expected["usual"]
    ]


@pytest.mark.parametrize("n", [1e3, 1e6, 1e9, 1e12])
def test_p_values_are_accurate_across_sample_sizes(spark, n):
    f, r = 3.0, 1.959964 / n**0.5
    p_values_df = spark.range(1).select(
        f_p_value(F.lit(f), F.lit(2), F.lit(n)),
        f_p_value(F.lit(1e6), F.lit(2), F.lit(n)),
        correlation_p_value(F.lit(r), F.lit(n)),
    )
    closed_form = np.exp(-n / 2 * np.log1p(2 * f / n))
    assert p_values_df.first() == (
        pytest.approx(closed_form, rel=1e-3),
        0,
        pytest.approx(0.05, rel=0.01),
    )
