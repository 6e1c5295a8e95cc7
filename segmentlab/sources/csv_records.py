"""Parallel parsing of CSV files exported by other tools, using each file's own header.

Quoted fields may span lines, so Spark's reader would process each file in a single task. However,
a line continues a record if and only if an odd number of quotes precedes it, which can be computed
as a running total. Input DataFrames have ``file_name``, ``line_no`` and ``line_text`` columns.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from segmentlab.functions.sql import aggregate, array, add_columns, text
from segmentlab.operators.groups import GroupStats
from segmentlab.sources.csv_lines import (
    add_column_without_inlining,
    matches_type_sql,
    split_fields,
    type_fields,
)

BLOCK_LINES = 100_000

# The line number if the line opens or closes a multiline field, otherwise null.
_QUOTE_TOGGLE_LINE = """if((length(line_text) - length(replace(line_text, '"'))) % 2 = 1, line_no, NULL)"""


def assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate each record's lines with newlines, keeping the number of its first line.

    Fails if a file ends inside a quoted field, since the rest of the file would become one record.
    """
    tagged_lines = add_columns(
        lines, block=f"line_no div {BLOCK_LINES}", turn=_QUOTE_TOGGLE_LINE
    )
    block_keys = ["file_name", "block"]
    block_toggles = aggregate(
        tagged_lines, block_keys, turns="count(turn)", last="max(turn)"
    )
    block_stats = GroupStats(block_toggles, block_keys).table
    file_toggles = aggregate(block_stats, ["file_name"], turns="sum(turns)")
    if unterminated := file_toggles.filter("turns % 2 = 1").first():
        raise ValueError(f"{unterminated.file_name} ends inside a quoted field")

    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_window = f"OVER (PARTITION BY file_name ORDER BY block {preceding_frame})"
    line_window = (
        f"OVER (PARTITION BY file_name, block ORDER BY line_no {preceding_frame})"
    )
    prior_block_stats = add_columns(
        block_stats,
        turns=f"sum(turns) {block_window}",
        last=f"max(last) {block_window}",
    )
    line_exprs = {
        "own_turns": f"count(turn) {line_window}",
        "own_last": f"max(turn) {line_window}",
    }
    is_continuation = "(coalesce(turns, 0) + own_turns) % 2 = 1"
    keyed_lines = add_columns(
        add_columns(tagged_lines, **line_exprs).join(prior_block_stats, block_keys),
        opening=f"if({is_continuation}, coalesce(own_last, last), turn)",
    )
    concat_expr = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    multiline_df = aggregate(
        keyed_lines.dropna(subset="opening"),
        ["file_name", "opening"],
        line_text=concat_expr,
    )
    single_line_df = keyed_lines.filter("opening IS NULL").select(
        "file_name", "line_no", "line_text"
    )
    return single_line_df.union(multiline_df)


def read_records(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return each record with its ``status``, ``line_text`` and, if it is good, its typed fields.

    Columns are resolved by name from each file's header. Extra columns are ignored and missing ones
    raise an error. A record is good if its field count matches the header and its values match
    their types. Unlike ``parse_lines``, accepts integers ending in '.0' and 'NaN' as a null number.
    """
    layouts = _parse_header_layouts(lines, schema)
    records = add_columns(
        split_fields(layouts.attach(assemble_records(lines))), is_header="line_no = 1"
    )
    integer_expr = "if(endswith(it, '.0'), left(it, length(it) - 2), it)"
    validate_expr = f"""CASE WHEN kind = 'string' OR it = '' THEN it
                       WHEN kind = 'date' THEN if({matches_type_sql("it", "date")}, it, NULL)
                       WHEN it = 'NaN' THEN ''
                       WHEN kind = 'double' THEN if({matches_type_sql("it", "double")}, it, NULL)
                       WHEN {matches_type_sql(integer_expr, "bigint")} THEN {integer_expr} END"""
    selected_fields = (
        "if(size(fields) = width, transform(places, place -> fields[place]), NULL)"
    )
    dtypes = array(map(text, schema.values()))
    aligned_df = add_column_without_inlining(
        records,
        f"zip_with({selected_fields}, {dtypes}, (it, kind) -> {validate_expr})",
        "own",
    )
    valid_fields = "if(exists(own, it -> it IS NULL), NULL, own)"
    return type_fields(add_columns(aligned_df, fields=valid_fields), schema)


def _parse_header_layouts(lines: DataFrame, schema: Mapping[str, str]) -> GroupStats:
    """Return each file's column count (``width``) and schema column positions (``places``)."""
    columns = array(map(text, schema))
    index_expr = "int(coalesce(array_position(fields, name), 0)) - 1"
    headers = split_fields(lines.filter("line_no = 1")).selectExpr(
        "file_name",
        "size(fields) AS width",
        f"transform({columns}, name -> {index_expr}) AS places",
    )
    layouts = GroupStats(headers, ["file_name"])
    if invalid_header := layouts.table.filter("array_contains(places, -1)").first():
        missing_columns = [
            name for name, index in zip(schema, invalid_header.places) if index < 0
        ]
        raise ValueError(
            f"{invalid_header.file_name} has no column {', '.join(missing_columns)}"
        )
    return layouts
