"""Test the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path

import pytest

from segmentlab.operators import sizing, skew
from segmentlab.plans import exports, extract, roll, sales
from segmentlab.sources.storage import create_scratch_folder
from segmentlab.sources.tables import PARCELS, SALES, read_tables
from tests.support.plans import physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_extract_shuffles_each_large_table_once(spark, town_dir):
    plan = physical_plan(extract.home_extract(spark, town_dir))
    assert (count_shuffles(plan), plan.count("BroadcastHashJoin")) == (2, 7)
    assert "PushedFilters: [IsNotNull(parcelid), IsNotNull(transactiondate)]" in plan


def test_coordinate_and_land_use_filters_are_pushed_down_to_parcel_scan(
    spark, town_dir
):
    plan = physical_plan(extract.home_extract(spark, town_dir), "formatted")
    [pushed_filters] = re.findall("PushedFilters: (.*latitude.*)", plan)
    expected = (
        "IsNotNull(latitude)",
        "IsNotNull(longitude)",
        "EqualTo(propertylandusetypeid,1)",
    )
    assert all(predicate in pushed_filters for predicate in expected)


def test_reusable_join_shuffles_only_the_batch(spark, town_dir, monkeypatch, configure):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parcels_df, sales_df = read_tables(spark, town_dir, PARCELS, SALES)
    with skew.standing_join(
        parcels_df.select("parcelid", "fips"), ["parcelid"]
    ) as join_batch:
        assert physical_plan(join_batch(sales_df)).count("ENSURE_REQUIREMENTS") == 1
        assert (
            join_batch(sales_df).count()
            == sales_df.join(parcels_df, "parcelid").count()
        )


def test_job_with_small_result_leaves_no_scratch_tables(spark, town_dir):
    scratch_root = Path(create_scratch_folder(spark).path.removeprefix("file:")).parent
    paths_before = set(scratch_root.iterdir())
    assert len(extract.describe_extract(spark, town_dir).collect()) == 56
    assert set(scratch_root.iterdir()) == paths_before


def test_salted_join_preserves_column_pruning(spark, town_dir, monkeypatch):
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    plan = physical_plan(sales.room_mean_intervals(spark, town_dir), "formatted")
    assert skew.SALT in plan
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "parcelid:bigint,logerror:double",
        "parcelid:bigint,bathroomcnt:double,bedroomcnt:double",
    }


@pytest.mark.parametrize("job", [roll.polynomial_features, roll.one_hot_descriptions])
def test_feature_encoding_does_not_shuffle(spark, town_dir, job):
    assert count_shuffles(physical_plan(job(spark, town_dir))) == 0


def test_wide_table_column_batches_scan_each_column_once(spark, town_dir):
    plan = physical_plan(roll.approx_quartiles(spark, town_dir), "formatted")
    scans = re.findall("ReadSchema: struct<(.*)>", plan)
    scanned_columns = ",".join(scans).split(",")
    assert (len(scans), len(scanned_columns), len(set(scanned_columns))) == (8, 33, 33)


def test_regex_is_evaluated_once_per_export_line(spark, town_dir):
    assert (
        physical_plan(exports.append_exports_by_name(spark, town_dir)).count("RLIKE")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        extract.latest_sale_per_parcel,
        extract.parcel_sale_alignment,
        sales.sales_sorted_by_error,
        sales.logerror_density,
        sales.logerror_histogram,
        sales.zip_box_summary,
        sales.zip_pearson_tests,
    ],
)
def test_plan_has_no_single_partition_exchange_cross_join_or_python_udf(
    spark, town_dir, job
):
    plan = physical_plan(job(spark, town_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)
