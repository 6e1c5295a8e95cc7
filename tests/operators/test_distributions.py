"""Tests for quantiles, chart aggregations and confidence intervals."""

from math import nan

import numpy as np
import pyarrow as pa
import pytest

from segmentlab.operators import groups, intervals, quantiles
from segmentlab.operators.distributions import (
    BoxPlot,
    ScatterPanel,
    count_histogram,
    density_curve,
    density_histogram,
    grid_counts,
)
from segmentlab.operators.intervals import bootstrap_intervals, normal_intervals
from segmentlab.operators.quantiles import summarise_values
from tests.support.brute import density
from tests.support.truth import close

QUANTILES = {
    "lowest": 0,
    "p001": 0.001,
    "q1": 0.25,
    "near_q1": 0.251,
    "median": 0.5,
    "highest": 1,
}


def make_long_df(spark, samples):
    names = [name for name, values in samples.items() for _ in values]
    values = np.concatenate(list(samples.values()), dtype=float)
    return spark.createDataFrame(pa.table({"name": names, "x": values}))


@pytest.fixture(scope="module")
def awkward_samples():
    rng = np.random.default_rng(1)
    return {
        "heavy tails": rng.standard_cauchy(60_001),
        "sorted": np.arange(30_000.0),
        "few values": rng.integers(3, size=20_000),
        "gap at the median": np.repeat([-1e300, 1e300], 5_000)
        * rng.uniform(1, 2, 10_000),
        "ties end at the median": np.append(np.zeros(4_000), rng.random(4_000)),
        "constant": np.full(5_000, 0.1),
        **{
            f"size {n}": rng.normal(size=n)
            for n in (1, 2, 3, 1_999, 2_000, 2_001, 2_002)
        },
    }


@pytest.mark.parametrize(
    "limit",
    [None, (quantiles, "MAX_BRACKET_VALUES", 5), (groups, "MAX_BROADCAST_GROUPS", 2)],
    ids=["usual", "narrowed brackets", "too many groups to broadcast"],
)
def test_exact_quantiles(spark, awkward_samples, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(*limit)
    rows = summarise_values(
        make_long_df(spark, awkward_samples), "x", ["name"], QUANTILES
    ).collect()
    assert {row.name: [row[name] for name in QUANTILES] for row in rows} == {
        name: close(list(np.quantile(values, list(QUANTILES.values()))), abs=0)
        for name, values in awkward_samples.items()
    }


def test_density_histogram_includes_the_maximum_and_empty_bins(table):
    df = table("x double", (0,), (5,), (10,), (nan,), (None,))
    expected_bins = [(0, 0, 5, 1, 1 / 15), (1, 5, 10, 2, 2 / 15)]
    assert sorted(density_histogram(df, "x").collect()) == expected_bins
    constant_histogram = density_histogram(table("x int", *[(3,)] * 5), "x")
    assert sorted(constant_histogram.collect()) == [
        (0, 2.5, 3, 0, 0),
        (1, 3, 3.5, 5, 2),
    ]


def test_count_histogram_computes_bins_per_group(spark):
    df = make_long_df(spark, {"constant": [2, 2], "mostly zero": [0] * 7 + [8]})
    assert sorted(count_histogram(df, "x", ["name"]).collect()) == [
        ("constant", 0, 1, 2, 2, 2),
        ("mostly zero", 0, 4, 0, 2, 7),
        ("mostly zero", 3, 4, 6, 8, 1),
    ]


@pytest.mark.parametrize(
    "summary", [summarise_values, density_histogram, count_histogram, density_curve]
)
def test_all_missing_input_returns_no_rows(table, summary):
    assert summary(table("x double", (None,), (nan,)), "x").collect() == []


def test_density_curve_matches_brute_force_kde(spark):
    rng = np.random.default_rng(2)
    samples = {
        "far outlier": np.append(rng.normal(size=3_000), 1e4),
        "tiny": [1e-9, 3e-9],
    }
    curves = density_curve(
        make_long_df(spark, {**samples, "constant": [0.1] * 3}), "x", ["name"]
    )
    rows = curves.collect()
    assert len(rows) == 400
    for row in rows:
        assert row.density == close(density(samples[row.name], row.bandwidth, row.x))


def test_box_plot_fences_are_inclusive(table):
    box_plot = BoxPlot(
        table("x int", *[(x,) for x in (-5, -4, 2, 3, 4, 5, 6, 12, 13, None)]), "x"
    )
    assert box_plot.summary().collect() == [(9, 2, 4, 6, -4, 12, 1, 1)]
    assert box_plot.beyond_whiskers().collect() == [(-5,), (13,)]


def test_grid_counts_skips_row_only_in_panels_with_a_missing_coordinate(table):
    rows = [(0, 1, 7, "p"), (10, nan, 7, "q"), (10, 3, 7, None)]
    df = table("a int, b double, c int, kind string", *rows)
    cells = grid_counts(
        df, [ScatterPanel("a", "b"), ScatterPanel("a", "c", "kind")], bins=5, shade="b"
    )
    assert set(cells.collect()) == {
        ("a", "b", 0, 0, None, None, 1, 1),
        ("a", "b", 4, 4, None, None, 1, 3),
        ("a", "c", 0, 0, "kind", "p", 1, 1),
        ("a", "c", 4, 0, "kind", "q", 1, None),
        ("a", "c", 4, 0, "kind", None, 1, 3),
    }


def test_normal_intervals(spark):
    rows = normal_intervals(
        make_long_df(spark, {"one": [4], "two": [1, 3]}), "x", ["name"]
    ).collect()
    assert sorted(rows) == [
        ("one", 1, 4, None, None, None),
        ("two", 2, 2, close(2**0.5), close(0.04), close(3.96)),
    ]


def test_bootstrap_in_blocks_matches_resampling_the_whole_group(spark, monkeypatch):
    monkeypatch.setattr(intervals, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(3)
    samples = {
        "one block": rng.lognormal(size=40),
        "many blocks": rng.standard_t(2, size=3_000),
        "one value floods": np.append(np.ones(9_000), rng.normal(size=300)),
    }
    df = make_long_df(spark, {**samples, "single": [0.3]})
    *rows, singleton_row = sorted(bootstrap_intervals(df, "x", ["name"]).collect())
    assert singleton_row == ("single", 1, 0.3, 0.3, 0.3)
    for row in rows:
        means = np.array(
            [rng.choice(samples[row.name], row.n).mean() for _ in range(5_000)]
        )
        assert 0.005 <= (means < row.ci_low).mean() <= 0.055
        assert 0.945 <= (means < row.ci_high).mean() <= 0.995
    repartitioned_rows = sorted(
        bootstrap_intervals(df.repartition(5), "x", ["name"]).collect()
    )
    assert [row[1:] for row in repartitioned_rows[:3]] == [
        close(row[1:]) for row in rows
    ]


@pytest.mark.parametrize("n", [7, 2_000, 2_001, 10**11])
def test_resample_allocates_exactly_n_draws_in_proportion_to_block_size(n):
    edges = [0, 1, n // 3, n // 3 + 2, n]
    draws = np.diff(
        [intervals.draws_before(edge, n, 4_000, (77, 5)) for edge in edges], axis=0
    )
    assert (draws >= 0).all() and (draws.sum(axis=0) == n).all()
    proportions = np.diff(edges) / n
    np.testing.assert_allclose(draws.mean(axis=1), n * proportions, rtol=0.06)
    np.testing.assert_allclose(
        draws.var(axis=1), n * proportions * (1 - proportions), rtol=0.1
    )
