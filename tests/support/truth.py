"""DuckDB test oracle and table comparison helpers."""

from functools import cached_property
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from segmentlab.plans import extract_sql, preparation_sql, sales_sql, samples_sql
from segmentlab.sources.tables import SCHEMAS


class DuckDBOracle:
    """DuckDB views of the tables in ``data_dir``, with cached inputs for the reference checks."""

    def __init__(self, data_dir: str):
        self._database = duckdb.connect()
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._database.read_parquet(str(files)).create_view(table_name)

    def frame(self, sql: str) -> pd.DataFrame:
        return self._database.sql(sql).df()

    def check(self, df: DataFrame, sql: str) -> None:
        """Assert that ``df`` has the same schema and rows as the query result."""
        assert_same_table(df.toArrow(), pa.table(self._database.sql(sql)))

    @cached_property
    def roll(self) -> pd.DataFrame:
        derived_columns = (
            f"{extract_sql.DESCRIPTIONS}, {preparation_sql.PARCEL_SPLIT} AS split"
        )
        return self.frame(
            f"SELECT roll.*, {derived_columns} FROM {extract_sql.ALL_PARCELS} roll"
        )

    @cached_property
    def sales(self) -> pd.DataFrame:
        return self.frame(f"FROM {extract_sql.ALL_SALES}")

    @cached_property
    def sold(self) -> pd.DataFrame:
        return self.frame(f"FROM {sales_sql.SALES_WITH_PARCELS}")

    @cached_property
    def homes(self) -> pd.DataFrame:
        return self.frame(
            f"{samples_sql.WITH_HOMES} FROM homes ORDER BY parcelid, logerror"
        )

    @cached_property
    def train(self) -> pd.DataFrame:
        return self.homes.query("split == 'train'")

    @cached_property
    def trimmed(self) -> pd.DataFrame:
        return self.frame(
            f"{samples_sql.HOMES_WITHOUT_OUTLIERS} ORDER BY parcelid, logerror"
        )

    @cached_property
    def trimmed_train(self) -> pd.DataFrame:
        return self.trimmed.query("split == 'train'")


def close(expected, abs: float = 1e-12):
    """Return a matcher that tolerates floating-point error and treats NaNs as equal."""
    return pytest.approx(expected, rel=1e-9, abs=abs, nan_ok=True)


def sort_by_home(df: DataFrame) -> pd.DataFrame:
    """Collect ``df`` to pandas, sorted in the same order as ``DuckDBOracle.homes``."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(["parcelid", "logerror"], ignore_index=True)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, value in expected_row.items():
            if actual_row[name] != value:
                elements = value if isinstance(value, list) else [value]
                all_floats = all(isinstance(element, float) for element in elements)
                assert all_floats and actual_row[name] == close(
                    value
                ), f"{name} is {actual_row[name]!r} in {expected_row}"


def _types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first, so that rounding cannot change the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()
