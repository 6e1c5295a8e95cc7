"""Test the exploration reports and the side outputs and logs of the data preparation jobs."""

import logging
import math

import pytest

from segmentlab.plans import (
    exports,
    extract,
    extract_sql,
    preparation,
    reports,
    roll,
    samples,
)
from segmentlab.plans.segmenter import LABEL_COLUMNS
from segmentlab.sources.storage import Folder, Manifests
from segmentlab.sources.tables import SALES, read_table
from tests.support import brute, charts, town
from tests.support.study import LOCATION, TESTED_PAIRS
from tests.support.truth import sort_by_home, close


def test_exploration_report(spark, data_dir, labelled_train, tmp_path, saved):
    train = labelled_train
    rows = reports.exploration_report(spark, data_dir, tmp_path).collect()
    assert {row.test: row[1:] for row in rows} == {
        "pearson_bathroomcnt_bedroomcnt": brute.pearson(
            train, "bathroomcnt", "bedroomcnt"
        ),
        "anova_bedbath": brute.anova(train.logerror, train.cluster_bedbath),
        "anova_bedbathsqft": brute.anova(train.logerror, train.cluster_bedbathsqft),
        "anova_latlong": brute.anova(train.logerror, train.cluster_latlong),
    }
    charts.check_location_clusters(saved("location_clusters"), train)
    charts.check_room_intervals(saved("room_intervals"), train)
    charts.check_error_histogram(saved("error_histogram"), train)
    charts.check_error_density(saved("error_density"), train)
    charts.check_ranked_correlations(saved("error_correlations"), train)
    charts.check_cluster_scatter(saved("cluster_scatter"), train)


def test_trimmed_exploration(spark, data_dir, truth, tmp_path, saved):
    train = truth.trimmed_train
    test_results = reports.trimmed_exploration(spark, data_dir, tmp_path)
    rows = {row.test: row for row in test_results.collect()}
    assert len(rows) == 9
    for x, y in TESTED_PAIRS:
        assert rows[f"pearson_{x}_{y}"][1:] == (*brute.pearson(train, x, y), None)
    points = brute.min_max_scale(train, train, LOCATION)
    for k in range(3, 9):
        row = rows[f"anova_latlong_{k}"]
        brute.check_clustering(points, row.centres, k)
        assert row[1:5] == brute.anova(
            train.logerror, brute.nearest(points, row.centres)
        )

    saved_splits = sort_by_home(saved("samples"))
    assert list(saved_splits.split) == list(truth.trimmed.split)
    assert list(saved_splits[list(LABEL_COLUMNS)].nunique()) == [3, 3, 3, 4]
    labelled = saved_splits.query("split == 'train'")
    charts.check_elbow_curves(saved("elbow_curves"), train)
    charts.check_correlation_matrix(saved("correlation_matrix"), train)
    charts.check_pairwise_bins(saved("pairwise_bins"), train)
    charts.check_cluster_histograms(saved("cluster_histograms"), labelled)
    charts.check_cluster_boxes(saved("cluster_boxes"), labelled)
    counts_before = truth.homes.split.value_counts()
    counts_after = truth.trimmed.split.value_counts()
    expected_sizes = {
        (split, counts_before[split], counts_after[split])
        for split in ("train", "validate", "test")
    }
    assert set(saved("sample_sizes").collect()) == expected_sizes


def test_report_resumes_after_failure_and_writes_new_version_after_success(
    spark, town_dir, tmp_path, monkeypatch
):
    def count_versions():
        tables = (table for table in tmp_path.iterdir() if table.name != "_editions")
        return {
            table.name: Manifests(Folder(spark, str(table))).count() for table in tables
        }

    def simulate_failure(*_):
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(reports, "density_curve", simulate_failure)
        reports.exploration_report(spark, town_dir, tmp_path)
    assert len(count_versions()) == 6
    for version in (1, 2):
        assert reports.exploration_report(spark, town_dir, tmp_path).count() == 4
        assert list(count_versions().values()) == [version] * 7


def test_default_output_folder_is_logged(spark, town_dir, caplog):
    [file_path, *_] = exports.csv_typed_load(spark, town_dir).inputFiles()
    [warning] = [
        record for record in caplog.records if "no folder was named" in record.message
    ]
    assert warning.args[0].removeprefix("file:") in file_path


def test_describe_extract(spark, data_dir, truth):
    homes = truth.frame(extract_sql.HOME_EXTRACT)
    rows = sorted(extract.describe_extract(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(enumerate(homes.columns))
    for row in rows:
        values = homes[row.column_name].dropna()
        if row.data_type in ("string", "date"):
            counts = values.astype(str).value_counts().sort_index()
            mode_stats = (
                (counts.idxmax(), counts.max()) if len(counts) else (None, None)
            )
            assert row[3:] == (len(values), len(counts), *mode_stats, *[None] * 7)
        elif values.empty:
            assert row[3:] == (0, *[None] * 10)
        else:
            n, *summary_stats = values.astype(float).describe()
            assert row[3:] == (n, None, None, None, *map(close, summary_stats))


def test_split_exact_sizes(spark, data_dir, truth):
    homes = sort_by_home(samples.split_exact_sizes(spark, data_dir))
    assert homes[["parcelid", "logerror"]].equals(truth.homes[["parcelid", "logerror"]])
    n_test = math.ceil(len(homes) / 5)
    n_validate = math.ceil(3 * (len(homes) - n_test) / 10)
    expected_sizes = {
        "train": len(homes) - n_test - n_validate,
        "validate": n_validate,
        "test": n_test,
    }
    assert dict(homes.split.value_counts()) == expected_sizes


def test_split_homes_writes_full_splits_and_logs_sizes(
    spark, data_dir, truth, tmp_path, saved, caplog
):
    with caplog.at_level(logging.INFO, "segmentlab"):
        samples.split_homes(spark, data_dir, tmp_path)
    train = saved("samples").filter("split = 'train'").drop("split")
    assert (train.count(), len(train.columns)) == (len(truth.train), 18)
    assert "56 columns" in caplog.text and f"'train': {len(truth.train)}" in caplog.text


def test_saved_tidy_table_retains_extra_well_populated_columns(
    spark, town_dir, tmp_path, saved
):
    returned_columns = preparation.tidy_homes(spark, town_dir, tmp_path).columns
    assert set(saved("tidy").columns) == {*returned_columns, "lotsizesquarefeet"}


def test_malformed_export_lines_are_quarantined_unchanged(
    spark, town_dir, tmp_path, saved
):
    assert (
        exports.csv_typed_load(spark, town_dir, tmp_path).count()
        == len(town.GOOD_LINES) + 2
    )
    quarantine_df = saved("lines").filter("status = 'bad' AND file_name = 'mixed.csv'")
    assert sorted(row.line_text for row in quarantine_df.collect()) == sorted(
        town.BAD_LINES
    )


def test_load_export_files_parses_only_valid_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([town.HEADER, *town.BAD_LINES, *town.GOOD_LINES])
    )
    rows = exports.load_export_files(spark, str(tmp_path)).collect()
    assert [row.file_name for row in rows] == ["a.csv"] * len(town.GOOD_LINES)
    assert ' a, "b" \\' in [row.propertyzoningdesc for row in rows]


def test_complete_parcels_are_written(spark, town_dir, tmp_path, saved):
    column_report = roll.drop_by_completeness(
        spark, town_dir, tmp_path, row_share=0.4
    ).collect()
    saved_df = saved("complete_parcels")
    assert saved_df.columns == [row.column_name for row in column_report if row.kept]
    assert saved_df.count() == column_report[0].rows_kept < town.N_PARCELS


def test_indicator_names_are_written(spark, town_dir, tmp_path, saved):
    encoded_df = roll.one_hot_descriptions(spark, town_dir, tmp_path)
    saved_df = saved("indicator_names")
    names = [row.name for row in sorted(saved_df.collect())]
    assert names == encoded_df.schema["indicators"].metadata["names"]
    assert names[2:4] == [
        "airconditioningdesc_single family residential",
        "heatingorsystemdesc_Single Family Residential",
    ]


def test_error_names_missing_table(spark, tmp_path):
    tables = {
        name: rows
        for name, rows in town.build_source_tables().items()
        if name != "storytype"
    }
    with pytest.raises(FileNotFoundError, match="storytype"):
        extract.home_extract(spark, town.write_tables(tmp_path, tables))


def test_error_names_missing_source_column(spark, town_dir, tmp_path):
    read_table(spark, town_dir, SALES).drop("logerror").write.parquet(
        f"{tmp_path}/{SALES}.parquet"
    )
    with pytest.raises(ValueError, match=f"{SALES} has no column logerror"):
        extract.latest_sale_per_parcel(spark, tmp_path)


@pytest.mark.parametrize("column", ["taxamount", "poolcnt"])
def test_error_names_missing_column_to_drop_or_fill(spark, town_dir, column):
    with pytest.raises(ValueError, match=column):
        preparation.clean_extract(extract.home_extract(spark, town_dir).drop(column))
