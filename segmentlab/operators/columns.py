"""Helpers for selecting, validating and reshaping columns."""

import re
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType

from segmentlab.functions.sql import all_not_null, quoted


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise a ValueError listing any required columns that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"{table_name} has no column {', '.join(missing_columns)}")


def columns_of_type(
    df: DataFrame,
    data_type: type[DataType] = NumericType,
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of the columns of a given type (numeric by default) in schema order."""
    fields = (field for field in df.schema if isinstance(field.dataType, data_type))
    return [field.name for field in fields if field.name not in exclude]


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regular expression."""
    return [name for name in df.columns if re.search(pattern, name)]


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown column name raises an error."""
    require_columns(df, names)
    return df.selectExpr(*(quoted(name) for name in df.columns if name not in names))


def nan_to_null_expressions(df: DataFrame) -> dict[str, str]:
    """Map each column name to a SQL expression that converts NaN to null.

    Spark counts NaN as non-null and sorts it above every number, but here it means missing data.
    """
    return {
        name: (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("double", "float")
            else quoted(name)
        )
        for name, dtype in df.dtypes
    }


def as_number(name: str) -> str:
    """Return a SQL expression that casts a numeric column to double and converts NaN to null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def select_group_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Select the ``by`` columns and ``column`` as a double ``value``, dropping incomplete rows."""
    values_df = df.selectExpr(*map(quoted, by), f"{as_number(column)} AS value")
    return values_df.filter(all_not_null([*by, "value"]))


def unpivot_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "column_name",
) -> DataFrame:
    """Unpivot ``columns`` to rows of ``id_columns``, ``name`` and a non-missing ``value``."""
    value_exprs = [f"{as_number(column)} AS {quoted(column)}" for column in columns]
    wide_df = df.selectExpr(*map(quoted, id_columns), *value_exprs)
    long_df = wide_df.unpivot(
        list(id_columns), [quoted(column) for column in columns], name, "value"
    )
    return long_df.filter("value IS NOT NULL")
