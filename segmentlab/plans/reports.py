"""End-to-end report pipelines, from the source tables to the final results.

All three reports read the extract cached in ``cache_dir`` and build it only on a cache miss.
An interrupted report resumes from its ``out_dir``. Rerunning a completed one adds a version there.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentlab.operators.correlation import (
    compute_correlation_matrix,
    rank_by_correlation,
)
from segmentlab.operators.distributions import (
    BoxPlot,
    count_histogram,
    density_curve,
    density_histogram,
    pair_plot,
)
from segmentlab.operators.groups import create_local_table, fill_missing_keys
from segmentlab.operators.significance import anova_of_moments, pearson_test
from segmentlab.operators.splitting import filter_splits, sample_sizes
from segmentlab.plans.cluster_models import build_leaderboard
from segmentlab.plans.exploration import NUMERIC_COLUMNS, TESTED_PAIRS, room_intervals
from segmentlab.plans.extract import load_or_build_extract
from segmentlab.plans.preparation import TARGET
from segmentlab.plans.samples import (
    prepare_and_split,
    report_split_sizes,
    store_and_log_sizes,
    trim,
)
from segmentlab.plans.segmenter import ENCODER, Segmenter
from segmentlab.plans.segments import (
    build_cluster_grids,
    aggregate_error_by_cluster,
    label_homes,
)
from segmentlab.plans.sweeps import LocationSweep, build_elbow_table
from segmentlab.session import run_concurrently
from segmentlab.sources.saved import TableSetVersion
from segmentlab.sources.storage import resolve_output_folder, small_result

TESTED_SEGMENTATIONS = ("bedbath", "bedbathsqft", "latlong")

_ANOVA_COLUMNS = ("n", "f_stat AS statistic", "p_value", "reject")


@small_result
def model_report(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Prepare, split and cluster the homes, and return the leaderboard of log error models."""
    homes_df = _acquire_homes(spark, data_dir, cache_dir)
    return build_leaderboard(ENCODER.transform(label_homes(homes_df)))


@small_result
def exploration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Write chart tables for the train split and return the results of four hypothesis tests."""
    train = filter_splits(_acquire_homes(spark, data_dir, cache_dir), "train")
    segmenter = Segmenter.fit(train, TESTED_SEGMENTATIONS)
    table_builders = {
        "location_clusters": lambda: LocationSweep(train).assignments(),
        "room_intervals": lambda: room_intervals(train),
        "error_histogram": lambda: density_histogram(train, TARGET),
        "error_density": lambda: density_curve(train, TARGET),
        "error_correlations": lambda: rank_by_correlation(
            train, NUMERIC_COLUMNS, TARGET
        ),
        "cluster_scatter": lambda: build_cluster_grids(segmenter.transform(train)),
        "verdicts": lambda: _run_segment_tests(train, segmenter),
    }
    return _finalize_report(
        spark, TableSetVersion(resolve_output_folder(spark, out_dir)), table_builders
    )


@small_result
def trimmed_exploration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Analyze the homes with outliers removed and return the results of nine hypothesis tests.

    Writes the chart tables, the split sizes before and after outlier removal, and the three
    splits with their cluster labels. Everything is fitted on the trimmed train split.
    """
    version = TableSetVersion(resolve_output_folder(spark, out_dir))
    homes_df = _acquire_homes(spark, data_dir, cache_dir)
    labeled_df = version.table(
        "samples", lambda: label_homes(trim(homes_df)), partition_by=["split"]
    )
    train = filter_splits(labeled_df, "train")
    table_builders = {
        "verdicts": lambda: _run_location_tests(train),
        "elbow_curves": lambda: build_elbow_table(train),
        "correlation_matrix": lambda: compute_correlation_matrix(
            train, NUMERIC_COLUMNS
        ),
        "pairwise_bins": lambda: pair_plot(train, NUMERIC_COLUMNS),
        "cluster_histograms": lambda: count_histogram(
            train, TARGET, ["cluster_bedbath"]
        ),
        "cluster_boxes": lambda: BoxPlot(train, TARGET, ["cluster_bedbath"]).summary(),
        "sample_sizes": lambda: _compare_split_sizes(homes_df, labeled_df),
    }
    return _finalize_report(spark, version, table_builders)


def _acquire_homes(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> DataFrame:
    extract_df = load_or_build_extract(spark, data_dir, cache_dir)
    return store_and_log_sizes(prepare_and_split(extract_df, hold=None), "prepared")


def _run_pearson_tests(
    train: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    return pearson_test(train, column_pairs).selectExpr(
        "concat_ws('_', 'pearson', x, y) AS test",
        "n",
        "r AS statistic",
        "p_value",
        "reject",
    )


def _run_segment_tests(train: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Run a Pearson test on the room counts and an ANOVA of log error for each segmentation."""
    results_df = anova_of_moments(
        aggregate_error_by_cluster(train, segmenter), ["segmentation"]
    )
    anova_df = fill_missing_keys(
        results_df, "segmentation", segmenter.clusterings, zero=["n"]
    ).selectExpr("concat('anova_', segmentation) AS test", *_ANOVA_COLUMNS)
    return _run_pearson_tests(train, TESTED_PAIRS[:1]).unionByName(anova_df)


def _run_location_tests(train: DataFrame) -> DataFrame:
    """Run all Pearson tests and an ANOVA of log error for each number of location clusters."""
    results_df = LocationSweep(train).tests()
    anova_df = results_df.selectExpr(
        "concat('anova_latlong_', k) AS test", *_ANOVA_COLUMNS, "centres"
    )
    return _run_pearson_tests(train, TESTED_PAIRS).unionByName(
        anova_df, allowMissingColumns=True
    )


def _compare_split_sizes(homes: DataFrame, trimmed_df: DataFrame) -> DataFrame:
    sizes_before = sample_sizes(homes)
    sizes_after = report_split_sizes(trimmed_df, "without outliers")
    rows = [(split, sizes_before[split], sizes_after[split]) for split in sizes_before]
    return create_local_table(
        homes.sparkSession, rows, "split string, n_before bigint, n_after bigint"
    )


def _finalize_report(
    spark: SparkSession,
    edition: TableSetVersion,
    tables: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    """Build and save a report's independent tables concurrently and return its test results."""
    saved_dfs = run_concurrently(
        spark, lambda name: edition.table(name, tables[name]), tables
    )
    edition.finish()
    return dict(zip(tables, saved_dfs))["verdicts"]
