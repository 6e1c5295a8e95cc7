"""Tests for cleaning, profiling and scalar conversions against hand-computed results."""

from math import nan

import pytest
from pyspark.sql import functions as F

from segmentlab.functions.scalars import (
    flag_to_int,
    map_values_to_labels,
    number_to_category,
    recode,
    truncate_to_long,
)
from segmentlab.operators import profiling
from segmentlab.operators.cleaning import (
    CleaningRules,
    clean_columns,
    clean_table,
    fill_zero,
    filter_by_completeness,
)
from segmentlab.operators.columns import columns_matching, columns_of_type, drop_columns


@pytest.fixture
def gappy(table):
    return table(
        "a double, b int, c int, d int",
        (1, 1, 1, 1),
        (2, 2, 2, None),
        (3, 3, None, None),
        (4, None, None, None),
        (nan, None, None, 5),
    )


def test_select_and_drop_columns(table):
    df = table("id int, roomtypeid bigint, width double, `a.b` string")
    assert columns_matching(df, "^id$|typeid") == ["id", "roomtypeid"]
    assert columns_of_type(df, exclude=["id"]) == ["roomtypeid", "width"]
    assert drop_columns(df, ["id", "width"]).columns == ["roomtypeid", "a.b"]
    with pytest.raises(ValueError, match="height"):
        drop_columns(df, ["height"])


def test_fill_zero_matches_column_type(table):
    df = table("x double, flag string", (None, None), (nan, ""), (2, "Y"))
    assert fill_zero(df, ["x", "flag"]).collect() == [(0, "0"), (0, ""), (2, "Y")]


def test_drops_only_unprotected_columns_strictly_above_null_threshold(table):
    rows = [(i, i or None, i if i > 1 else None, None) for i in range(20)]
    df = table("key int, at_limit int, over int, needed int", *rows)
    rules = CleaningRules("key", "^id$", protected=["needed"])
    assert clean_columns(df, rules, hold=None).columns == ["key", "at_limit", "needed"]


def test_deduplication_ignores_ids_and_keeps_smallest_key(table):
    rows = [
        (5, 1, "a", None),
        (3, 2, "a", 0),
        (4, 3, "A", 0),
        (6, 4, "", 0),
        (1, 5, None, 0),
    ]
    df = table("key int, id int, name string, pools int", *rows)
    rules = CleaningRules("key", "^id$", fill_zero=["pools"], max_null_share=0.5)
    assert sorted(clean_table(df, rules).collect()) == [
        (3, "a", 0),
        (4, "A", 0),
        (6, "", 0),
    ]


def test_completeness_drops_rows_first_and_rounds_half_to_even(gappy):
    filtered_df, report_df = filter_by_completeness(
        gappy, column_share=0.5, row_share=0.5
    )
    assert filtered_df.collect() == [(1, 1, 1), (2, 2, 2), (3, 3, None)]
    assert report_df.collect()[2:] == [("c", 2, 2, True, 3), ("d", 1, 2, False, 3)]


def test_missing_values_by_row_and_column(gappy):
    expected_by_row = [(0, 0, 1), (1, 0.25, 1), (2, 0.5, 1), (3, 0.75, 2)]
    assert profiling.missing_by_row(gappy).collect() == expected_by_row
    assert profiling.missing_by_column(gappy).collect()[:2] == [
        ("a", 1, 0.2),
        ("b", 2, 0.4),
    ]
    assert profiling.missing_by_column(gappy.limit(0)).first() == ("a", 0, None)
    assert profiling.table_shape(gappy).collect() == [(5, 4)]


@pytest.mark.parametrize("bands", [1, 2, 8])
def test_describe_numeric(table, bands):
    rows = [
        (1, 0.1, 5, None),
        (2, 0.1, None, nan),
        (3, 0.1, None, None),
        (10, nan, None, None),
    ]
    df = table("`x.y` int, constant double, single int, void double", *rows)
    assert sorted(profiling.describe_numeric(df, bands=bands).collect()) == [
        ("constant", 3, pytest.approx(0.1), 0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("single", 1, 5, None, 5, 5, 5, 5, 5),
        ("void", 0, *[None] * 7),
        ("x.y", 4, 4, pytest.approx((50 / 3) ** 0.5), 1, 1.75, 2.5, 4.75, 10),
    ]


def test_describe_text_breaks_ties_by_code_point(table):
    rows = [(text, None) for text in ("\U0001f3e0", "\U0001f3e0", "Ａ", "Ａ", "", None)]
    summary_df = profiling.describe_text(table("name string, void string", *rows))
    assert sorted(summary_df.collect()) == [
        ("name", 5, 3, "Ａ", 2),
        ("void", 0, 0, None, None),
    ]


def test_distinct_estimate_counts_empty_strings_and_merges_signed_zeros(table):
    df = table("x double, name string", (0.0, ""), (-0.0, " "), (nan, None))
    assert profiling.estimate_distinct(df).collect() == [("x", 2, 1), ("name", 2, 2)]


def test_code_conversions(table):
    code, labels = F.col("code"), {1: "a"}
    df = table("code double", (1.0,), (-2.9,), (nan,), (None,)).select(
        recode(code, labels),
        map_values_to_labels(code, labels),
        truncate_to_long(code),
        number_to_category(code),
    )
    assert df.collect() == [
        ("a", "a", 1, "1"),
        ("-2", None, -2, "-2"),
        (None,) * 4,
        (None,) * 4,
    ]


def test_flag_to_int_requires_exact_match(table):
    df = table(
        "flag string", *[(flag,) for flag in ("Y", "0", "y", "Y ", "1", "", None)]
    )
    actual = [row[0] for row in df.select(flag_to_int(F.col("flag"))).collect()]
    assert actual == [1, 0, *[None] * 5]
