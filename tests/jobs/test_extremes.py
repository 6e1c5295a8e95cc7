"""Test jobs on empty input and on the code paths used only for large tables."""

import pytest

from segmentlab.operators import groups, sizing, skew
from segmentlab.plans import (
    exploration,
    exports,
    extract,
    extract_sql,
    imports,
    measure_models,
    preparation,
    reports,
    roll,
    sales,
    sales_sql,
    samples,
    segments,
    sweeps,
    validation,
)
from segmentlab.sources.tables import SCHEMAS
from segmentlab.streaming import sales as streams
from segmentlab.streaming import sales_sql as streams_sql
from tests.support.town import write_tables

EMPTY_INPUT_ROW_COUNTS = {
    extract.source_checks: 13,
    extract.describe_extract: 56,
    imports.import_extract: 0,
    samples.sample_shapes: 3,
    exploration.trimmed_error_charts: 14,
    segments.cluster_silhouettes: 0,
    sweeps.trimmed_cluster_scatter: 0,
    validation.cross_validate_lasso: 0,
    validation.monthly_backtest: 0,
    exports.csv_type_inference: 13,
    roll.describe_numeric_columns: 44,
    roll.approx_distinct_values: 47,
    sales.category_anova: 5,
    sales.sales_sorted_by_error: 0,
    preparation.cleaning_funnel: 11,
    samples.outlier_fences: 22,
    exploration.correlation_matrix: 196,
    measure_models.lasso_measure_path: 28,
    reports.model_report: 5,
    reports.exploration_report: 4,
    streams.stream_target_correlations: 7,
}

JOIN_JOBS = {
    extract.home_extract: extract_sql.HOME_EXTRACT,
    sales.zip_box_summary: sales_sql.ZIP_BOX_SUMMARY,
    streams.stream_monthly_error: streams_sql.MONTHLY_ERROR,
}


@pytest.mark.parametrize("job", EMPTY_INPUT_ROW_COUNTS, ids=lambda job: job.__name__)
def test_empty_input_returns_expected_row_count(spark, tmp_path, job):
    empty_dir = write_tables(tmp_path, {table: [] for table in SCHEMAS})
    assert len(job(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS[job]


@pytest.mark.parametrize("job", JOIN_JOBS, ids=lambda job: job.__name__)
def test_forced_salting_preserves_results(spark, data_dir, truth, monkeypatch, job):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(groups, "MAX_BROADCAST_GROUPS", 1)
    truth.check(job(spark, data_dir), JOIN_JOBS[job])
