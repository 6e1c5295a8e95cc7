"""Row-level conversions of codes, flags and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values_to_labels(column: Column, labels: Mapping) -> Column:
    """Map each value to its label. Unmapped values become null."""
    if not labels:
        return F.lit(None).cast("string")
    return F.coalesce(
        *(F.when(column == value, label) for value, label in labels.items())
    )


def truncate_to_long(column: Column) -> Column:
    """Truncate a number toward zero. NaN and values that overflow 64 bits become null."""
    return column.try_cast("bigint")


def number_to_category(column: Column) -> Column:
    """Cast the integer part of a numeric code to a string, so that 1.0 becomes '1'."""
    return truncate_to_long(column).cast("string")


def recode(column: Column, labels: Mapping[float, str]) -> Column:
    """Map numeric codes to labels. Unmapped codes are kept as strings."""
    return F.coalesce(map_values_to_labels(column, labels), number_to_category(column))


def flag_to_int(
    column: Column, true_value: str = "Y", false_value: str = "0"
) -> Column:
    """Convert a string flag to 1 or 0. Unrecognised values become null."""
    return map_values_to_labels(column, {true_value: 1, false_value: 0})
