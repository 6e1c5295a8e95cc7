"""Check significance tests and confidence intervals against brute-force references."""

import numpy as np

from segmentlab.plans import exploration, sales
from segmentlab.sources.storage import materialize
from tests.support import brute, charts, study
from tests.support.truth import close


def test_pearson_tests(spark, data_dir, truth):
    rows = exploration.pearson_tests(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(study.TESTED_PAIRS)
    for row in rows:
        assert row[2:] == brute.pearson(truth.train, row.x, row.y)


def test_zip_pearson_tests(spark, data_dir, truth):
    area_column = "calculatedfinishedsquarefeet"
    sales_by_zip = dict(
        list(truth.sold.dropna(subset=area_column).groupby("regionidzip"))
    )
    rows = sales.zip_pearson_tests(spark, data_dir).collect()
    assert sorted(row.regionidzip for row in rows) == sorted(sales_by_zip)
    for row in rows:
        zip_df = sales_by_zip[row.regionidzip]
        n, r, p_value, reject = brute.pearson(zip_df, area_column, "logerror")
        assert (row.n, row.r, row.reject) == (n, r, reject)
        if r is None:
            assert (row.slope, row.intercept, row.p_value) == (None, None, None)
            continue
        assert [row.slope, row.intercept] == close(
            list(np.polyfit(zip_df[area_column], zip_df.logerror, 1))
        )
        is_perfect_fit = len(zip_df.drop_duplicates([area_column, "logerror"])) == 2
        assert row.p_value == (0 if is_perfect_fit else p_value)


def test_category_anova(spark, data_dir, truth):
    rows = sales.category_anova(spark, data_dir).collect()
    assert sorted(row.factor for row in rows) == sorted(study.FACTORS)
    for row in rows:
        groups = truth.sold[row.factor]
        assert row.k == groups.nunique()
        assert (row.n, *row[3:]) == brute.anova(truth.sold.logerror, groups)


def test_room_bootstrap_intervals(spark, data_dir, truth):
    charts.check_room_intervals(
        exploration.room_bootstrap_intervals(spark, data_dir), truth.train
    )


def test_trimmed_error_charts(spark, data_dir, truth):
    result = materialize(exploration.trimmed_error_charts(spark, data_dir))
    correlations_df = result.filter("chart = 'correlation'")
    intervals_df = result.filter("chart != 'correlation'")
    train = truth.trimmed_train
    charts.check_ranked_correlations(
        correlations_df.withColumnRenamed("value", "abs_r"), train
    )
    charts.check_room_intervals(
        intervals_df.withColumnRenamed("value", "mean_logerror"), train
    )
    assert sorted(row[:4] for row in intervals_df.collect()) == [
        (chart, position, feature, room_count)
        for chart, feature in (("bathrooms", "bathroomcnt"), ("bedrooms", "bedroomcnt"))
        for position, room_count in enumerate(sorted(set(train[feature])), start=1)
    ]
