"""Strict parsing of manually maintained CSV files with one record per line.

Spark's CSV reader tolerates stray quotes, parses '1,850' and 'NaN' as numbers and silently skips
blank lines. This module classifies each line independently as good, bad, empty or header. It
operates on batch or streaming DataFrames with ``file_name``, ``is_header`` and ``line_text``.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from segmentlab.functions.sql import aggregate, array, quoted, text
from segmentlab.operators.groups import append_null_row
from segmentlab.sources.storage import Folder

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

# Matches a field and its comma, capturing the value without enclosing quotes. Needs valid quoting.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def relative_path_sql(folder: Folder) -> str:
    """Return SQL for a row's file path relative to ``folder`` (the name, if that is the file)."""
    depth = len(re.split("/+", folder.uri()))
    # Spark returns the path URL-encoded.
    decoded_path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return f"regexp_replace({decoded_path}, '^([^/]+/+){{1,{depth}}}', '')"


def add_line_numbers(text_df: DataFrame, file_name_expr: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for a batch or streaming text source.

    ``file_name_expr`` is SQL for the reported file name. Line numbers start at 1 and increase
    monotonically but are not consecutive: each file split is numbered from its byte offset. This
    lets multiple tasks read a large file and number its lines without a shuffle.
    """

    def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_counts = Counter()
        for batch in batches:
            splits = pc.run_end_encode(batch["piece"])
            offsets = batch["start"].to_numpy()
            line_numbers = offsets + 1 + (offsets > 0)
            start = 0
            for split_id, end in zip(
                splits.values.to_pylist(), splits.run_ends.to_pylist()
            ):
                line_numbers[start:end] += line_counts[split_id] + np.arange(
                    end - start
                )
                line_counts[split_id], start = line_counts[split_id] + end - start, end
            yield batch.select(["file_name", "line_text"]).add_column(
                1, "line_no", line_numbers
            )

    lines = text_df.selectExpr(
        f"{file_name_expr} AS file_name",
        "concat(_metadata.file_block_start, ' ', _metadata.file_path) AS piece",
        "_metadata.file_block_start AS start",
        "value AS line_text",
    )
    return lines.mapInArrow(
        number_lines, "file_name string, line_no bigint, line_text string"
    )


def mark_headers(lines: DataFrame) -> DataFrame:
    """Replace ``line_no`` with the ``is_header`` flag expected by the parsing functions."""
    return lines.selectExpr("file_name", "line_no = 1 AS is_header", "line_text")


def parse_lines(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return each line with its ``status`` and, for 'good' lines, its typed fields.

    A line is good if it is properly quoted, has one field per ``schema`` column, and every field
    is either empty (read as null) or valid for its type: bigint, finite double, ISO date or string.
    """
    return type_fields(split_fields(lines, list(schema.values())), schema)


def type_fields(records: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Like ``parse_lines``, for records already split into ``fields`` (null if malformed)."""
    cast_exprs, checks = [], ["fields IS NOT NULL"]
    for i, (name, dtype) in enumerate(schema.items()):
        field = f"get(fields, {i})"
        if dtype == "string":
            field = f"""replace({field}, '""', '"')"""
        elif dtype == "double":
            checks.append(f"(abs(typed.{quoted(name)}) = double('inf')) IS NOT TRUE")
        else:
            checks.append(f"(typed.{quoted(name)} IS NOT NULL OR {field} = '')")
        cast_exprs.append(f"try_cast(nullif({field}, '') AS {dtype}) AS {quoted(name)}")
    typed_df = add_column_without_inlining(
        records, f"struct({', '.join(cast_exprs)})", "typed"
    )
    status = f"""CASE WHEN is_header THEN 'header' WHEN line_text = '' THEN 'empty'
                      WHEN {" AND ".join(checks)} THEN 'good' ELSE 'bad' END"""
    return add_column_without_inlining(typed_df, status, "status").selectExpr(
        "file_name",
        "line_text",
        "status",
        *(
            f"if(status = 'good', typed.{name}, NULL) AS {name}"
            for name in map(quoted, schema)
        ),
    )


def infer_types(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column.

    Uses every properly quoted line with the expected field count, without sampling. Columns with
    no values default to double.
    """
    records = split_fields(
        lines.filter("NOT is_header"), ["string"] * len(columns)
    ).select("fields")
    padded = f"coalesce(fields, array_repeat('', {len(columns)}))"
    values = append_null_row(records).selectExpr(
        f"posexplode({padded}) AS (position, value)"
    )
    is_integer = f"{matches_type_sql('value', 'bigint')} AND try_cast(value AS bigint) IS NOT NULL"
    type_rank = f"""max(CASE WHEN value = '' THEN NULL WHEN {is_integer} THEN 0
                           WHEN {matches_type_sql("value", "double")} THEN 1 ELSE 2 END)"""
    summary = aggregate(
        values, ["position"], non_null="count_if(value != '')", breadth=type_rank
    )
    return summary.selectExpr(
        "position",
        f"{array(map(text, columns))}[position] AS column_name",
        "non_null",
        "array('bigint', 'double', 'string')[coalesce(breadth, 1)] AS inferred_type",
    )


def split_fields(lines: DataFrame, dtypes: Sequence[str] = ()) -> DataFrame:
    """Add a ``fields`` array, which is null unless the line has one well-formed field per type.

    If ``dtypes`` is empty, any number of fields is accepted. Enclosing quotes are stripped, but
    embedded quotes remain escaped (doubled).
    """
    field_patterns = (
        (
            _FIELD_PATTERN
            if dtype == "string"
            else f'(?:"(?:{_TYPE_PATTERNS[dtype]})?"|{_TYPE_PATTERNS[dtype]})?+'
        )
        for dtype in dtypes
    )
    record_pattern = (
        ",".join(field_patterns) or f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    )
    line_pattern = text(rf"\A{record_pattern}\z")
    extract_expr = (
        f"regexp_extract_all(concat(line_text, ','), {text(_FIELD_CONTENT_PATTERN)}, 1)"
    )
    fields = f"""CASE WHEN NOT line_text RLIKE {line_pattern} THEN NULL
                      WHEN contains(line_text, '"') THEN {extract_expr}
                      ELSE split(line_text, ',') END"""
    return add_column_without_inlining(lines, fields, "fields")


def add_column_without_inlining(df: DataFrame, expression: str, name: str) -> DataFrame:
    """Add an expensive column via a generator so the optimizer cannot inline it into filters."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def matches_type_sql(field: str, dtype: str) -> str:
    """Return a SQL predicate checking that ``field`` matches the text format of ``dtype``."""
    return f"{field} RLIKE " + text(rf"\A{_TYPE_PATTERNS[dtype]}\z")
