"""Test that streams and merges match batch results after incremental loads, failures and replays."""

import datetime
import os
from contextlib import contextmanager, nullcontext
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from segmentlab.plans.extract_sql import HOME_EXTRACT
from segmentlab.plans.refresh import StoredExtract
from segmentlab.sources import batch_table
from segmentlab.sources.batch_table import BatchTable
from segmentlab.sources.storage import Folder
from segmentlab.sources.tables import SALES, SCHEMAS, to_ddl, read_sources
from segmentlab.streaming import sales, sales_sql
from segmentlab.streaming.exports import ingest_exports
from tests.support import town
from tests.support.truth import DuckDBOracle, close

STREAMS = {
    sales.stream_latest_sale: sales_sql.LATEST_SALE_SUMMARY,
    sales.stream_distinct_sales: sales_sql.DISTINCT_SALES,
    sales.stream_monthly_error: sales_sql.MONTHLY_ERROR,
    sales.stream_target_correlations: sales_sql.FEATURE_CORRELATIONS,
}


@pytest.fixture
def deliver(tmp_path):
    """Write the non-sales tables to ``data``; return a function that writes a third of the sales."""
    tables = town.build_source_tables()
    all_sales = tables.pop(SALES)
    town.write_tables(tmp_path / "data", tables)

    def write_sales_batch(batch_index: int) -> None:
        path = tmp_path / "data" / f"{SALES}.parquet" / f"{batch_index}.parquet"
        town.write_rows(path, SALES, all_sales[batch_index::3])

    return write_sales_batch


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, deliver, stop_at_next_commit, job
):
    def run():
        return job(spark, f"{tmp_path}/data", f"{tmp_path}/out")

    deliver(0)
    run()
    deliver(1)
    with stop_at_next_commit(after=False):
        run()
    with stop_at_next_commit(after=True):
        run()
    deliver(2)
    DuckDBOracle(f"{tmp_path}/data").check(run(), STREAMS[job])


@pytest.fixture
def stored_rows_unread(monkeypatch):
    """Fail if a block looks up stored ``BatchTable`` rows; full-table reads return no rows."""

    @contextmanager
    def forbid_reads():
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "read", lambda table: table._empty)
            patch.delattr(BatchTable, "_current")
            yield

    return forbid_reads


@pytest.mark.parametrize("job", [sales.stream_latest_sale, sales.stream_distinct_sales])
def test_small_batch_writes_only_changes_without_reading_stored_rows(
    spark, tmp_path, deliver, stored_rows_unread, job
):
    def count_stored_rows():
        return spark.read.parquet(f"{tmp_path}/out/*/data/*").count()

    deliver(0)
    job(spark, f"{tmp_path}/data", f"{tmp_path}/out")
    initial_count = count_stored_rows()
    sale_date = datetime.date(2017, 1, 2)
    late_sale = {
        "id": -1,
        "parcelid": town.FIRST_PARCEL + 650,
        "transactiondate": sale_date,
    }
    rows = [{**late_sale, "logerror": 0.0}, {**late_sale, "logerror": -0.0}]
    town.write_rows(
        tmp_path / "data" / f"{SALES}.parquet" / "late.parquet", SALES, rows
    )
    with stored_rows_unread():
        job(spark, f"{tmp_path}/data", f"{tmp_path}/out")
    assert count_stored_rows() == initial_count + 1
    DuckDBOracle(f"{tmp_path}/data").check(
        job(spark, f"{tmp_path}/data", f"{tmp_path}/out"), STREAMS[job]
    )


@pytest.mark.parametrize("column", ["logerror", "parcelid", "transactiondate"])
def test_stream_fails_on_missing_column_until_file_is_fixed(
    spark, tmp_path, deliver, column
):
    def run():
        return sales.stream_distinct_sales(spark, f"{tmp_path}/data", f"{tmp_path}/out")

    deliver(0)
    deliver(1)
    invalid_file = tmp_path / "data" / f"{SALES}.parquet" / "1.parquet"
    pq.write_table(pq.read_table(invalid_file).drop_columns(column), invalid_file)
    with pytest.raises(
        Exception, match=f"{SALES} has no column {column} in .*1.parquet"
    ):
        run()
    deliver(1)
    DuckDBOracle(f"{tmp_path}/data").check(run(), sales_sql.DISTINCT_SALES)


def test_scoring_resumes_with_saved_model(
    spark, tmp_path, town_dir, deliver, stop_at_next_commit
):
    def run():
        return sales.stream_score_sales(
            spark, f"{tmp_path}/data", f"{tmp_path}/out"
        ).collect()

    deliver(0)
    initial_predictions = {row.parcelid: row.prediction for row in run()}
    deliver(1)
    with stop_at_next_commit(after=True):
        run()
    deliver(2)
    rows = run()
    single_run_rows = sales.stream_score_sales(spark, town_dir).collect()
    assert sorted(row.id for row in rows) == sorted(row.id for row in single_run_rows)
    assert all(
        row.prediction == initial_predictions.get(row.parcelid, row.prediction)
        for row in rows
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    input_dir.mkdir()

    def run():
        return sorted(ingest_exports(spark, str(input_dir), out_dir).collect())

    assert run() == []
    (input_dir / "a.csv").write_text(
        "\n".join([town.HEADER, *town.GOOD_LINES, "", *town.BAD_LINES])
    )
    (input_dir / "header.csv").write_text(town.HEADER)
    date_range = datetime.date(2016, 2, 29), datetime.date(2017, 3, 21)
    first_summary = (
        "a.csv",
        len(town.GOOD_LINES),
        len(town.BAD_LINES),
        *date_range,
        close(-0.4 / 6),
    )
    assert run() == [first_summary]

    # Delete the checkpoint commit so the first batch appears interrupted and is replayed.
    for commit_file in (out_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    (input_dir / "old.csv").write_text(f"{town.HEADER}\nnonsense\n")
    os.utime(input_dir / "old.csv", (1e9, 1e9))
    assert run() == run() == [first_summary, ("old.csv", 0, 1, None, None, None)]
    quarantined_rows = (
        spark.read.parquet(f"{out_dir}/lines").filter("status = 'bad'").collect()
    )
    assert sorted(row.line_text for row in quarantined_rows) == sorted(
        [*town.BAD_LINES, "nonsense"]
    )


def test_ingest_distinguishes_files_by_path_and_logs_hidden_files(
    spark, tmp_path, caplog
):
    for name in ("a/x.csv", "b c/x.csv", "a/_y.csv"):
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text(
            f"{town.HEADER}\n{town.make_export_line()}"
        )
    rows = ingest_exports(spark, f"{tmp_path}/in box", tmp_path / "out").collect()
    assert sorted(row[:2] for row in rows) == [("a/x.csv", 1), ("b c/x.csv", 1)]
    assert "a/_y.csv" in caplog.text


def test_merged_extract_matches_full_rebuild(
    spark, town_dir, tmp_path, stop_at_next_commit
):
    sources = read_sources(spark, town_dir)
    extract = StoredExtract(Folder(spark, str(tmp_path)))
    batches = [
        replace(sources, sales=sources.sales.filter(f"id div 450 = {i}"))
        for i in range(4)
    ]
    extract.merge(0, batches[0])
    initial_count = extract.read().count()
    with stop_at_next_commit(after=False):
        extract.merge(1, batches[1])
    assert extract.read().count() == initial_count
    for batch_id in (1, 1, 2, 0, 3):
        extract.merge(batch_id, batches[batch_id])
    DuckDBOracle(town_dir).check(extract.read(), HOME_EXTRACT)


@pytest.mark.parametrize("folded", [False, True])
def test_extract_merge_inserts_replaces_and_deletes_parcel_rows(
    spark, table, town_dir, tmp_path, monkeypatch, stored_rows_unread, folded
):
    monkeypatch.setattr(batch_table, "FOLDED_AT_ONCE", 2 if folded else 8)
    sources = read_sources(spark, town_dir)
    extract = StoredExtract(Folder(spark, str(tmp_path)))
    merge_steps = [
        ("2017-03-01", [0]),
        ("2017-03-01", [0, 1]),
        ("2017-02-01", [0, 1]),
        ("2017-04-01", [3]),
        ("2018-01-01", []),
        ("2017-12-01", []),
    ]
    for i, (sale_date, expected_errors) in enumerate(merge_steps):
        sale = (i, town.FIRST_PARCEL + 650, i, datetime.date.fromisoformat(sale_date))
        with nullcontext() if folded else stored_rows_unread():
            extract.merge(
                i, replace(sources, sales=table(to_ddl(SCHEMAS[SALES]), sale))
            )
        assert (
            sorted(row.logerror for row in extract.read().collect()) == expected_errors
        )
