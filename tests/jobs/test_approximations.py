"""Test that the approximate jobs stay within their documented error bounds."""

import numpy as np

from segmentlab.plans import roll, sales
from tests.support.brute import check_quantile_rank, density


def check_quartiles(values, row):
    for estimate, probability in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert estimate in set(values)
        check_quantile_rank(values, estimate, probability)
    assert row.q1 <= row.median <= row.q3


def test_approx_quartiles(spark, data_dir, truth):
    rows = roll.approx_quartiles(spark, data_dir).collect()
    assert len({row.column_name for row in rows}) == len(rows) == 33
    for row in rows:
        values = truth.roll[row.column_name].dropna()
        if values.empty:
            assert row[1:] == (0, None, None, None, None, None)
        else:
            assert (row.n, row.min, row.max) == (
                len(values),
                values.min(),
                values.max(),
            )
            check_quartiles(values, row)


def test_approx_distinct_values(spark, data_dir, truth):
    rows = roll.approx_distinct_values(spark, data_dir).collect()
    assert len({row.column_name for row in rows}) == len(rows) == 47
    for row in rows:
        values = truth.roll[row.column_name]
        assert row.n == values.count()
        assert abs(row.n_unique - values.nunique()) <= 0.03 * values.nunique()
        assert row.n_unique <= row.n


def test_approx_outlier_fences(spark, data_dir, truth, tmp_path, saved):
    rows = roll.approx_outlier_fences(spark, data_dir, tmp_path).collect()
    assert sorted(row.column_name for row in rows) == sorted(roll.OUTLIER_COLUMNS)
    drop_mask = np.zeros(len(truth.roll), bool)
    for row in rows:
        values = truth.roll[row.column_name]
        train = values[truth.roll.split == "train"].dropna()
        check_quantile_rank(train, row.q1, 0.25)
        check_quantile_rank(train, row.q3, 0.75)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (row.q1 - margin, row.q3 + margin)
        is_outlier = (values < row.lower_fence) | (values > row.upper_fence)
        assert (row.n, row.n_outside) == (len(train), is_outlier.sum())
        drop_mask |= is_outlier
    output = saved("parcels_within_fences").toArrow()
    assert sorted(output["parcelid"].to_pylist()) == sorted(
        truth.roll.parcelid[~drop_mask]
    )


def test_approx_zip_box_summary(spark, data_dir, truth):
    errors_by_zip = dict(list(truth.sold.groupby("regionidzip").logerror))
    rows = sales.approx_zip_box_summary(spark, data_dir).collect()
    assert sorted(row.regionidzip for row in rows) == sorted(errors_by_zip)
    for row in rows:
        errors = errors_by_zip[row.regionidzip]
        check_quartiles(errors, row)
        lower = row.q1 - 1.5 * (row.q3 - row.q1)
        upper = row.q3 + 1.5 * (row.q3 - row.q1)
        inliers = errors[errors.between(lower, upper)]
        assert (row.n, row.whisker_low, row.whisker_high) == (
            len(errors),
            min(inliers),
            max(inliers),
        )
        assert (row.n_below, row.n_above) == (
            (errors < lower).sum(),
            (errors > upper).sum(),
        )


def test_approx_county_density(spark, data_dir, truth):
    errors_by_county = {
        fips: v for fips, v in truth.sold.groupby("fips").logerror if v.nunique() > 1
    }
    curves = (
        sales.approx_county_density(spark, data_dir).toPandas().sort_values("point")
    )
    assert set(curves.fips) == set(errors_by_county)
    for fips, curve in curves.groupby("fips"):
        errors = errors_by_county[fips].to_numpy()
        bandwidth = errors.std(ddof=1) * len(errors) ** -0.2
        grid = np.linspace(
            errors.min() - 3 * bandwidth, errors.max() + 3 * bandwidth, 200
        )
        exact_density = [density(errors, bandwidth, x) for x in grid]
        assert list(curve.point) == list(range(200))
        assert set(curve.n) == {len(errors)}
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.x, grid, atol=1e-12)
        np.testing.assert_allclose(curve.density, exact_density, rtol=0.003, atol=1e-15)
