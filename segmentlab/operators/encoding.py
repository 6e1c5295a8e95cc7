"""One-hot encoding and polynomial features for linear models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import array, add_columns, quoted, text
from segmentlab.operators.columns import as_number

Term = tuple[str, ...]


@dataclass(frozen=True)
class OneHotEncoder:
    """Encode columns as 0/1 indicators, dropping each column's lexicographically first level.

    Levels are fixed at fit time, so all samples get the same indicators. Nulls, the first level
    and unseen values all encode as zeros.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], max_levels: int = 10_000
    ) -> "OneHotEncoder":
        """Learn the distinct levels of string columns.

        Each level adds an expression to the query plan, so exceeding ``max_levels`` is an error.
        """
        values_df = train_df.unpivot(
            [], [quoted(name) for name in columns], "name", "level"
        ).dropna()
        level_rows = values_df.distinct().take(max_levels + 1)
        if len(level_rows) > max_levels:
            raise ValueError(f"more than {max_levels} levels in {', '.join(columns)}")
        return cls(
            {
                name: sorted(r.level for r in level_rows if r.name == name)
                for name in columns
            }
        )

    @property
    def names(self) -> list[str]:
        """The indicator column names in output order, formatted as '<column>_<level>'."""
        return [name for name, _ in self._indicators()]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add one column per indicator. For levels that differ only in case, use ``vector``."""
        return add_columns(df, **dict(self._indicators()))

    def vector(self) -> Column:
        """Return all indicators as a single array column, in the order of ``names``."""
        return F.expr(array(expr for _, expr in self._indicators())).cast("array<int>")

    def _indicators(self) -> list[tuple[str, str]]:
        return [
            (f"{column}_{level}", f"int({quoted(column)} <=> {text(level)})")
            for column, levels in self.levels.items()
            for level in sorted(levels)[1:]
        ]


def polynomial_terms(
    columns: Sequence[str], degree: int, powers: bool = True
) -> list[Term]:
    """Return all polynomial terms up to ``degree``, ordered by degree and then by column order.

    The first term is the empty product (the intercept). Without ``powers``, no column is repeated
    within a term. This suits 0/1 indicators, which are unchanged when raised to a power.
    """
    combine = combinations_with_replacement if powers else combinations
    return [term for size in range(degree + 1) for term in combine(columns, size)]


def term_expression(term: Sequence[str]) -> str:
    """Return a SQL expression for the product of a term's columns."""
    return " * ".join(f"double({quoted(name)})" for name in term) or "double(1)"


def polynomial_vector(columns: Sequence[str], degree: int) -> Column:
    """Evaluate ``polynomial_terms`` as an array column, which is null if any input is missing."""
    is_complete = " AND ".join(f"{as_number(name)} IS NOT NULL" for name in columns)
    products = array(map(term_expression, polynomial_terms(columns, degree)))
    return F.expr(f"if({is_complete}, {products}, NULL)")
