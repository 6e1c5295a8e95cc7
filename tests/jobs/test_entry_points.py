"""Test the CLI and the import of externally generated extracts."""

import pandas as pd
import pytest

from segmentlab.__main__ import main
from segmentlab.plans import extract_sql, roll_sql
from segmentlab.plans.extract import load_or_build_extract
from segmentlab.plans.imports import import_extract_files


def test_cli_writes_result(spark, data_dir, truth, tmp_path):
    output_args = ["--out-dir", str(tmp_path), "--result", f"{tmp_path}/result"]
    main(["plans.roll.one_hot_descriptions", data_dir, *output_args])
    truth.check(spark.read.parquet(f"{tmp_path}/result"), roll_sql.ONE_HOT_DESCRIPTIONS)
    assert (tmp_path / "indicator_names").exists()


@pytest.mark.parametrize(
    "arguments",
    [
        ["plans.roll.no_such_job", "data"],
        ["plans.roll.nulls_by_row", "data", "--out-dir", "out"],
        ["plans.exports.csv_typed_load", "data"],
    ],
)
def test_cli_rejects_invalid_job_or_arguments(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert f"cannot run {arguments[0]}" in capsys.readouterr().err


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_imports_extract_written_by_pandas(spark, data_dir, truth, tmp_path, line_end):
    extract_df = truth.frame(extract_sql.HOME_EXTRACT)
    nullable_int_cols = extract_df.select_dtypes(pd.Int64Dtype()).columns
    reordered_df = (
        extract_df.astype(dict.fromkeys(nullable_int_cols, float))
        .assign(extra=1)
        .iloc[:, ::-1]
    )
    reordered_df.to_csv(tmp_path / "homes.csv", index=False, lineterminator=line_end)
    import_extract_files(spark, f"{tmp_path}/homes.csv", cache_dir=tmp_path / "cache")
    imported_df = load_or_build_extract(
        spark, f"{tmp_path}/no_tables", tmp_path / "cache"
    )
    truth.check(imported_df, extract_sql.EXTRACT_READ_FROM_CSV)
