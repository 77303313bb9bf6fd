"""DuckDB SQL equivalents of the CSV ingestion results."""

from lendscope.plans.shared_sql import MISSING_TOKENS
from lendscope.sources.schemas import APPLICATION_CSV_SCHEMA

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(?:(?:{_FIELD_PATTERN}),)+') THEN [
        if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
    FROM application_csv)"""
_TYPE_PATTERNS = {
    "bigint": " *[+-]?[0-9]+ *",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}


def _parse_field_sql(field: str, dtype: str) -> str:
    if dtype == "string":
        return f"if({field} IN {MISSING_TOKENS}, NULL, {field})"
    return f"if(regexp_full_match({field}, '{_TYPE_PATTERNS[dtype]}'), try_cast({field} AS {dtype}), NULL)"


_TYPED_COLUMNS = {
    name: _parse_field_sql(f"fields[{i}]", dtype)
    for i, (name, dtype) in enumerate(APPLICATION_CSV_SCHEMA.items(), 1)
}
_PARSE_ERROR_CONDITIONS = (
    f"(fields[{i}] NOT IN {MISSING_TOKENS} AND {expr} IS NULL)"
    for i, expr in enumerate(_TYPED_COLUMNS.values(), 1)
)

APPLICATION_CSV_INGEST = f"""
    SELECT line_id, status, {", ".join(f"if(status = 'ok', {expr}, NULL) AS {name}" for name, expr in _TYPED_COLUMNS.items())}
    FROM (
        SELECT *, CASE
            WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN len(fields) IS DISTINCT FROM 12 THEN 'malformed'
            WHEN {" OR ".join(_PARSE_ERROR_CONDITIONS)} THEN 'bad_number'
            WHEN fields[1] IN {MISSING_TOKENS} THEN 'no_key'
            ELSE 'ok' END AS status
        FROM {_SPLIT_LINES} WHERE line_no > 1)"""

CSV_SCHEMA_INFERENCE = f"""
    WITH cells AS (
        SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
            unnest(fields) AS field
        FROM {_SPLIT_LINES})
    SELECT file_name, column_no, column_name,
        CASE WHEN count(field) = 0 THEN 'string'
            WHEN count({_parse_field_sql("field", "bigint")}) = count(field) THEN 'bigint'
            WHEN bool_and(field IN {MISSING_TOKENS} OR {_parse_field_sql("field", "double")} IS NOT NULL) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(field) AS n_records, count(*) FILTER (field IN {MISSING_TOKENS}) AS n_missing
    FROM (SELECT file_name, width, column_no, field AS column_name FROM cells WHERE line_no = 1)
    LEFT JOIN (FROM cells WHERE line_no > 1) USING (file_name, width, column_no)
    GROUP BY file_name, column_no, column_name"""
