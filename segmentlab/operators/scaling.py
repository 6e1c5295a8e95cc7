"""Min-max scaling with bounds fitted on the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segmentlab.functions.sql import add_columns, number
from segmentlab.operators.columns import as_number


def compute_column_bounds(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    """Return each column's [min, max] in one scan. Both are None if it has no non-null values."""
    bound_exprs = [
        f"array(min({as_number(name)}), max({as_number(name)}))" for name in columns
    ]
    [bounds] = df.selectExpr(*bound_exprs).collect()
    return dict(zip(columns, bounds))


@dataclass(frozen=True)
class MinMaxScaler:
    """Maps each column's training minimum to 0 and maximum to 1, without clipping.

    A column that was constant in training is only shifted; one that had no values becomes null.
    """

    bounds: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "MinMaxScaler":
        """Fit the column bounds in one scan."""
        return cls(compute_column_bounds(train_df, columns))

    def expression(self, column: str) -> str:
        """Return the SQL expression that scales a column."""
        low, high = self.bounds[column]
        if low is None:
            return number(None)
        return f"(({as_number(column)} - {number(low)}) / {number(high - low or 1)})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return add_columns(
            df, **{column: self.expression(column) for column in self.bounds}
        )
