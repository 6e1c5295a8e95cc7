"""Test shared storage, table persistence and CSV handling."""

import csv
import datetime
import io
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from segmentlab.operators.groups import create_local_table
from segmentlab.sources.csv_lines import (
    infer_types,
    add_line_numbers,
    parse_lines,
    relative_path_sql,
)
from segmentlab.sources.saved import load_or_build, read_csv, write_csv
from segmentlab.sources.storage import (
    Folder,
    materialize,
    create_scratch_folder,
    temporary_folder,
)

LINE_SCHEMA = "file_name string, is_header boolean, line_text string"

EDGE_CASE_TEXT = st.text(
    st.sampled_from(',"\\ \t#a0é\x00\ufeff\u2028\U0001f3e0\r\n'), max_size=6
)
FEW_LARGE_EXAMPLES = settings(
    max_examples=6,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    database=None,
)


def unexpected():
    raise AssertionError("built although a complete save exists")


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_cleanup_preserves_parent(spark):
    with temporary_folder(spark) as scratch:
        assert scratch.hold(spark.range(3)).count() == 3
    folder = Path(scratch.path.removeprefix("file:"))
    assert not folder.exists() and folder.parent.exists()


def test_writes_fail_if_path_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("note", "é")
    folder.write_table("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        folder.write_text("note", "other")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        folder.write_table("numbers", spark.range(5))
    assert (folder.names(), folder.read_text("note")) == (["note", "numbers"], "é")


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rebuilds_partial_output_and_reuses_complete_output(
    spark, tmp_path, file_format
):
    folder = Folder(spark, str(tmp_path))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        load_or_build(folder, lambda: failing_df, file_format)
    assert load_or_build(folder, lambda: spark.range(3), file_format).count() == 3
    assert sorted(load_or_build(folder, unexpected, file_format).collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_csv_round_trip_preserves_numbers_dates_and_codes(spark, table, tmp_path):
    doubles = [0.1 + 0.2, 5e-324, sys.float_info.max, 2e23, 60371000000001.0]
    rows = [(2**63 - 1, x, datetime.date(2017, 12, 31), "07E1") for x in doubles] + [
        (None,) * 4
    ]
    df = table("key bigint, x double, day date, code string", *rows)
    write_csv(df, f"{tmp_path}/saved")
    assert set(read_csv(spark, f"{tmp_path}/saved", df.schema).collect()) == set(rows)
    assert read_csv(spark, f"{tmp_path}/saved").dtypes[:3] == df.dtypes[:3]


@FEW_LARGE_EXAMPLES
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=150))
def test_csv_round_trip_preserves_arbitrary_text(spark, pairs):
    rows = [(first, i, last) for i, (first, last) in enumerate(pairs)]
    df = create_local_table(spark, rows, "first string, place int, last string")
    with temporary_folder(spark) as folder:
        saved_rows = load_or_build(folder, lambda: df, "csv").orderBy("place").collect()
    assert saved_rows == [(first or None, i, last or None) for first, i, last in rows]


@FEW_LARGE_EXAMPLES
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=150))
def test_parses_lines_written_by_csv_module(spark, pairs):
    records = [
        [field.replace("\r", "").replace("\n", "") for field in pair] for pair in pairs
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]
    lines_df = create_local_table(
        spark, [("f", False, line) for line in lines], LINE_SCHEMA
    )
    parsed_df = parse_lines(lines_df, {"a": "string", "b": "string"}).select(
        "status", "a", "b"
    )
    assert parsed_df.collect() == [("good", a or None, b or None) for a, b in records]


def test_type_inference(table):
    columns = ["whole", "too_big", "exponent", "word", "date", "void"]
    lines_df = table(
        LINE_SCHEMA,
        ("f", True, ",".join(columns)),
        ("f", False, '+1,1,1,1,2017-01-01,""'),
        ("g", False, '"-007",9223372036854775808,07E1,n/a,,'),
        ("g", False, "skipped,for,its,width"),
    )
    dtypes = ["bigint", "double", "double", "string", "string", "double"]
    expected = list(zip(range(6), columns, [2, 2, 2, 2, 1, 0], dtypes))
    assert sorted(infer_types(lines_df, columns).collect()) == expected


@pytest.mark.parametrize(
    "task_bytes", [40, 10_000], ids=["split files", "files sharing a task"]
)
def test_lines_of_each_file_are_numbered_in_order(
    spark, configure, tmp_path, task_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": task_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )
    file_names = ["a b+%.csv", "é.csv"]
    for name in file_names:
        (tmp_path / name).write_text("".join(f"line {i}\r\n" for i in range(20)))
    name = relative_path_sql(Folder(spark, str(tmp_path)))
    lines = sorted(add_line_numbers(spark.read.text(str(tmp_path)), name).collect())
    assert len({line[:2] for line in lines}) == 40
    assert [line.line_text for line in lines] == [f"line {i}" for i in range(20)] * 2
    assert [line for line in lines if line.line_no == 1] == [
        (name, 1, "line 0") for name in file_names
    ]
