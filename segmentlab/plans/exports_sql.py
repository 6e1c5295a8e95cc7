"""DuckDB reference queries for the CSV export jobs."""

from segmentlab.plans.exports import EXPORT_SCHEMA
from segmentlab.plans.extract_sql import HOME_EXTRACT

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(EXPORT_SCHEMA))
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_TYPE_CHECKS = {
    "bigint": f"regexp_full_match(@, '{_INTEGER_PATTERN}') AND try_cast(@ AS BIGINT) IS NOT NULL",
    "double": f"regexp_full_match(@, '{_DECIMAL_PATTERN}') AND isfinite(try_cast(@ AS DOUBLE))",
    "date": "length(@) = 10 AND try_cast(@ AS DATE)::VARCHAR = @",
    "string": "true",
}

_UNQUOTED_COLUMNS = ", ".join(
    f"""nullif(if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '')
        AS {name}"""
    for name in EXPORT_SCHEMA
)

_RECORDS = f"""(
SELECT file_name, {_UNQUOTED_COLUMNS} FROM (
    SELECT file_name, regexp_extract(line_text, '^{_RECORD_PATTERN}$', {list(EXPORT_SCHEMA)}) AS raw
    FROM export_lines WHERE line_no != 1 AND regexp_full_match(line_text, '{_RECORD_PATTERN}')
))"""

_ALL_FIELDS_VALID = " AND ".join(
    f"({name} IS NULL OR {_TYPE_CHECKS[dtype].replace('@', name)})"
    for name, dtype in EXPORT_SCHEMA.items()
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in EXPORT_SCHEMA.items()
)

GOOD_LINES = (
    f"(SELECT {_TYPED_COLUMNS}, file_name FROM {_RECORDS} WHERE {_ALL_FIELDS_VALID})"
)

CSV_TYPED_LOAD = f"SELECT * EXCLUDE (file_name) FROM {GOOD_LINES}"

CSV_LINE_ACCOUNTS = f"""
SELECT file_name, n_lines, coalesce(good, 0) AS n_good,
       n_lines - n_good - n_empty - n_header AS n_bad, n_empty, n_header
FROM (
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (line_no = 1) AS n_header,
           count(*) FILTER (line_no != 1 AND line_text = '') AS n_empty
    FROM export_lines GROUP BY file_name
) LEFT JOIN (SELECT file_name, count(*) AS good FROM {GOOD_LINES} GROUP BY ALL) USING (file_name)
"""

CSV_TYPE_INFERENCE = f"WITH records AS MATERIALIZED {_RECORDS}" + " UNION ALL ".join(
    f"""SELECT {position} AS position, '{name}' AS column_name, count({name}) AS non_null,
               CASE WHEN bool_and({_TYPE_CHECKS["bigint"].replace("@", name)}) THEN 'bigint'
                    WHEN NOT bool_and(regexp_full_match({name}, '{_DECIMAL_PATTERN}')) THEN 'string'
                    ELSE 'double' END AS inferred_type
        FROM records WHERE {name} IS NOT NULL"""
    for position, name in enumerate(EXPORT_SCHEMA)
)

APPEND_EXPORTS_BY_NAME = f"({HOME_EXTRACT}) UNION ALL BY NAME {GOOD_LINES}"
