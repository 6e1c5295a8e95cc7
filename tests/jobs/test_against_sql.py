"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

import pytest

from segmentlab.plans import (
    cluster_models,
    cluster_models_sql,
    exploration,
    exploration_sql,
    exports,
    exports_sql,
    extract,
    extract_sql,
    preparation,
    preparation_sql,
    roll,
    roll_sql,
    sales,
    sales_sql,
    samples,
    samples_sql,
)
from segmentlab.streaming import sales as streams
from segmentlab.streaming import sales_sql as streams_sql

ALSO_ON = ["sf0.01"]

EXPECTED = {
    extract.home_extract: extract_sql.HOME_EXTRACT,
    extract.acquire_cached_extract: extract_sql.EXTRACT_READ_FROM_CSV,
    extract.extract_column_info: extract_sql.EXTRACT_COLUMN_INFO,
    extract.latest_sale_per_parcel: extract_sql.LATEST_SALE_PER_PARCEL,
    extract.parcel_sale_alignment: extract_sql.PARCEL_SALE_ALIGNMENT,
    extract.source_checks: extract_sql.SOURCE_CHECKS,
    exports.csv_typed_load: exports_sql.CSV_TYPED_LOAD,
    exports.csv_line_accounts: exports_sql.CSV_LINE_ACCOUNTS,
    exports.csv_type_inference: exports_sql.CSV_TYPE_INFERENCE,
    exports.append_exports_by_name: exports_sql.APPEND_EXPORTS_BY_NAME,
    roll.describe_numeric_columns: roll_sql.NUMERIC_COLUMN_SUMMARY,
    roll.describe_text_columns: roll_sql.TEXT_COLUMN_SUMMARY,
    roll.nulls_by_column: roll_sql.NULLS_BY_COLUMN,
    roll.nulls_by_row: roll_sql.NULLS_BY_ROW,
    roll.drop_by_completeness: roll_sql.COMPLETENESS_VERDICTS,
    roll.raw_correlation_matrix: roll_sql.RAW_CORRELATION_MATRIX,
    roll.one_hot_descriptions: roll_sql.ONE_HOT_DESCRIPTIONS,
    roll.polynomial_features: roll_sql.POLYNOMIAL_FEATURES,
    sales.sales_sorted_by_error: sales_sql.SALES_SORTED_BY_ERROR,
    sales.logerror_histogram: sales_sql.LOGERROR_HISTOGRAM,
    sales.logerror_density: sales_sql.LOGERROR_DENSITY,
    sales.zip_box_summary: sales_sql.ZIP_BOX_SUMMARY,
    sales.room_mean_intervals: sales_sql.ROOM_MEAN_INTERVALS,
    preparation.tidy_homes: preparation_sql.TIDY_HOMES,
    preparation.prepare_homes: preparation_sql.PREPARED_HOMES,
    preparation.first_homes: preparation_sql.FIRST_HOMES,
    preparation.column_drop_report: preparation_sql.COLUMN_DROP_REPORT,
    preparation.cleaning_funnel: preparation_sql.CLEANING_FUNNEL,
    samples.split_homes: samples_sql.SPLIT_HOMES,
    samples.sample_shapes: samples_sql.SAMPLE_SHAPES,
    samples.scale_homes: samples_sql.SCALED_HOMES,
    samples.outlier_fences: samples_sql.OUTLIER_FENCES,
    samples.flag_outliers: samples_sql.FLAGGED_OUTLIERS,
    samples.remove_outliers: samples_sql.HOMES_WITHOUT_OUTLIERS,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.target_correlations: exploration_sql.TARGET_CORRELATIONS,
    exploration.scatter_bins: exploration_sql.SCATTER_BINS,
    exploration.pairwise_bins: exploration_sql.PAIRWISE_BINS,
    cluster_models.mean_baseline: cluster_models_sql.MEAN_BASELINE,
    streams.stream_latest_sale: streams_sql.LATEST_SALE_SUMMARY,
    streams.stream_distinct_sales: streams_sql.DISTINCT_SALES,
    streams.stream_monthly_error: streams_sql.MONTHLY_ERROR,
    streams.stream_target_correlations: streams_sql.FEATURE_CORRELATIONS,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, truth, job):
    truth.check(job(spark, data_dir), EXPECTED[job])
