"""Helpers for building Spark SQL expression strings.

Operators that build one expression per column use SQL strings, which need a single JVM call,
whereas the Column API needs several for every expression node.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal. Spark would treat an unescaped ``${...}`` as a variable."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def number(value: float | None) -> str:
    """Build a full-precision double literal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def all_not_null(names: Iterable[str]) -> str:
    """Build a not-null predicate on all named columns. Unlike ``dropna``, it can be pushed down."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)


def aggregate(df: DataFrame, by: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by the ``by`` columns and compute each named aggregate expression."""
    columns = [F.expr(f"{expr} AS {quoted(name)}") for name, expr in agg_exprs.items()]
    return df.groupBy(*by).agg(*columns)


def add_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the columns of ``df``."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})
