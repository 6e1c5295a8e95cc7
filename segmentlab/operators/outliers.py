"""Interquartile range (IQR) outlier fences, fitted on one dataset and applicable to others."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentlab.functions.sql import aggregate, array, add_columns, number, text
from segmentlab.operators.columns import as_number
from segmentlab.operators.quantiles import OUTER_QUARTILES, summarise_columns

STANDARD_FACTOR = 1.5
EXTREME_FACTOR = 15.0


@dataclass(frozen=True)
class Fence:
    """Outlier bounds for one column, from ``q1 - k * iqr`` to ``q3 + k * iqr``.

    If the quartiles are equal, as in a count that is mostly zero, any other value is an outlier.
    A fence fitted on no values flags no outliers.
    """

    k: float
    n: int = 0
    q1: float | None = None
    q3: float | None = None

    @property
    def iqr(self) -> float | None:
        return self.q3 - self.q1 if self.n else None

    @property
    def lower(self) -> float | None:
        return self.q1 - self.k * self.iqr if self.n else None

    @property
    def upper(self) -> float | None:
        return self.q3 + self.k * self.iqr if self.n else None

    def excludes(self, column: str) -> str:
        """Return a SQL predicate for values strictly outside the fence; false if missing."""
        in_bounds = (
            f"{as_number(column)} BETWEEN {number(self.lower)} AND {number(self.upper)}"
        )
        return f"(({in_bounds}) IS FALSE)"


@dataclass(frozen=True)
class Fences:
    """Outlier fences keyed by column name."""

    columns: Mapping[str, Fence]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        k: float = EXTREME_FACTOR,
        approximate: bool = False,
    ) -> "Fences":
        """Fit a fence to each column's quartiles, which are exact unless ``approximate``."""
        summary_df = summarise_columns(train_df, columns, OUTER_QUARTILES, approximate)
        fences = {
            row.column_name: Fence(k, row.n, row.q1, row.q3)
            for row in summary_df.collect()
        }
        return cls({name: fences.get(name, Fence(k)) for name in columns})

    def with_factor(self, k: float) -> "Fences":
        """Return fences with the same quartiles and the IQR multiplier ``k``."""
        return Fences(
            {name: replace(fence, k=k) for name, fence in self.columns.items()}
        )

    def is_outlier(self) -> Column:
        """Return a non-null boolean column that is true if any value is outside its fence."""
        return F.expr(
            " OR ".join(fence.excludes(name) for name, fence in self.columns.items())
        )

    def flag(self, df: DataFrame, blame: str = "outlier_columns") -> DataFrame:
        """Add ``is_outlier`` and, in column ``blame``, the sorted names of the outlier columns."""
        outlier_names = array(
            f"if({self.columns[name].excludes(name)}, {text(name)}, NULL)"
            for name in sorted(self.columns)
        )
        flagged_df = df.withColumn("is_outlier", self.is_outlier())
        return add_columns(flagged_df, **{blame: f"array_compact({outlier_names})"})

    def remove(self, df: DataFrame) -> DataFrame:
        """Drop rows with an outlier in any fenced column."""
        return df.filter(~self.is_outlier())


def count_outliers(df: DataFrame, *fence_sets: Fences) -> DataFrame:
    """Return one row per fence with its statistics and outlier count, using one scan."""
    struct_exprs = [
        f"""struct({text(name)} AS column_name, {number(fence.k)} AS k, bigint({fence.n}) AS n,
                   {number(fence.q1)} AS q1, {number(fence.q3)} AS q3, {number(fence.iqr)} AS iqr,
                   {number(fence.lower)} AS lower_fence, {number(fence.upper)} AS upper_fence,
                   count_if({fence.excludes(name)}) AS n_outside)"""
        for fences in fence_sets
        for name, fence in fences.columns.items()
    ]
    return aggregate(df, [], entries=array(struct_exprs)).selectExpr("inline(entries)")
