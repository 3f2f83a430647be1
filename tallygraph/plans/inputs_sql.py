"""Shared DuckDB SQL subqueries over the standard input tables, used by the other `*_sql` modules."""

from __future__ import annotations

from collections.abc import Iterable

from tallygraph.schemas import CENSUS_SCHEMA, PAGES_SCHEMA

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"
INTEGER_PATTERN = f"{WHITESPACE_PATTERN}*[+-]?[0-9]+{WHITESPACE_PATTERN}*"
DECIMAL_PATTERN = rf"{WHITESPACE_PATTERN}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{WHITESPACE_PATTERN}*"
CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

CENSUS_TYPES = {field.name: field.dataType.simpleString() for field in CENSUS_SCHEMA}
PAGE_TYPES = {field.name: field.dataType.simpleString() for field in PAGES_SCHEMA}
STRING_COLUMNS = [
    name for name, data_type in CENSUS_TYPES.items() if data_type == "string"
]
INTEGER_COLUMNS = [name for name in CENSUS_TYPES if name not in STRING_COLUMNS]
FEATURE_COLUMNS = CENSUS_SCHEMA.names[1:-1]


def join_sql(fragments: Iterable[str], separator: str = ", ") -> str:
    return separator.join(fragments)


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def try_cast_field(expr: str, data_type: str) -> str:
    """Return SQL that casts a string expression to `data_type`, yielding null for invalid values."""
    if data_type == "string":
        return expr
    if data_type == "float":
        float_expr = f"TRY_CAST({strip_whitespace(expr)} AS FLOAT)"
        return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite({float_expr}) THEN {float_expr} END"
    if data_type == "timestamp_ntz":
        timestamp_expr = f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ')"
        return f"CASE WHEN strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%SZ') = {expr} THEN {timestamp_expr} END"
    return f"CASE WHEN regexp_full_match({expr}, '{INTEGER_PATTERN}') THEN TRY_CAST({strip_whitespace(expr)} AS {data_type}) END"


def cast_fields(column_types: dict[str, str]) -> str:
    """Return a select list that casts the elements of the `fields` list to typed columns."""
    return join_sql(
        f"{try_cast_field(f'fields[{index}]', data_type)} AS {name}"
        for index, (name, data_type) in enumerate(column_types.items(), 1)
    )


def select_data_lines(table: str) -> str:
    return f"""(
    SELECT *, first(line_text) OVER (PARTITION BY file_id ORDER BY line_no) AS header
    FROM {table} QUALIFY line_text <> header)"""


def dictionary(records: str, group_by: str = "") -> str:
    """Return SQL for the string columns' category codes. `group_by` is empty, or columns with a trailing comma."""
    return f"""(
    SELECT {group_by} column_name, category, count(*) AS n_records,
           CAST(row_number() OVER (PARTITION BY {group_by} column_name ORDER BY count(*) DESC, category) - 1 AS INT) AS code
    FROM (UNPIVOT {records} ON {join_sql(STRING_COLUMNS)} INTO NAME column_name VALUE category)
    GROUP BY {group_by} column_name, category)"""


def join_category_codes(records: str, join_condition: str = "true") -> str:
    """Return SQL that adds a `<column>_code` per string column from the `codes` rows matching `join_condition`."""
    lookups = (
        f"(SELECT code FROM codes WHERE column_name = '{name}' AND category = r.{name} AND {join_condition}) AS {name}_code"
        for name in STRING_COLUMNS
    )
    return f"(SELECT *, {join_sql(lookups)} FROM {records} r)"


def with_unseen_codes(records: str, columns: Iterable[str]) -> str:
    """Wrap a `join_category_codes` query, encoding unseen categories in `columns` as each column's dictionary size."""
    coalesce_exprs = (
        f"coalesce({name}_code, (SELECT count(*) FROM codes WHERE column_name = '{name}')) AS {name}_code"
        for name in columns
    )
    return f"(SELECT * REPLACE ({join_sql(coalesce_exprs)}) FROM {records})"


FEATURE_VECTOR = f"CAST([{join_sql(f'{name}_code' if name in STRING_COLUMNS else name for name in FEATURE_COLUMNS)}] AS DOUBLE[])"

IS_KNOWN = "occupation <> '?' AND native_country <> '?'"
IS_CLEAN = f"{join_sql((f'{name} IS NOT NULL' for name in CENSUS_TYPES), ' AND ')} AND {IS_KNOWN}"
CLEAN_RECORDS = f"(SELECT * FROM census_records WHERE {IS_CLEAN})"

CSV_FIELDS = f"""(
    SELECT file_id, line_no, header, [
        nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '({CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM {select_data_lines("census_lines")}
    WHERE regexp_full_match(line_text, '(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN})){{15}}'))"""

_INTEGER_PARSE_CHECKS = (
    f"(fields[{CENSUS_SCHEMA.names.index(name) + 1}] IS NULL OR {name} IS NOT NULL)"
    for name in INTEGER_COLUMNS
)
DELIVERED_RECORDS = f"""(
    SELECT * EXCLUDE (fields) FROM (SELECT file_id, line_no, fields, {cast_fields(CENSUS_TYPES)} FROM {CSV_FIELDS})
    WHERE x IS NOT NULL AND {join_sql(_INTEGER_PARSE_CHECKS, " AND ")})"""

EXPORTED_PAGE_LINES = f"""(
    SELECT file_id, line_no, {cast_fields(PAGE_TYPES)}, list_count(fields) AS n_given
    FROM (SELECT *, [nullif(field, '') FOR field IN string_split(line_text, chr(9))] AS fields
          FROM {select_data_lines("page_lines")})
    WHERE len(fields) = 13 AND page_id IS NOT NULL)"""

EXPORTED_PAGES = f"""(
    SELECT {join_sql(PAGE_TYPES)} FROM {EXPORTED_PAGE_LINES}
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY file_id DESC, line_no DESC) = 1)"""

EXPORTED_LINKS = f"""(
    SELECT file_id, line_no, {cast_fields({"src": "bigint", "dst": "bigint"})}
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM {select_data_lines("link_lines")})
    WHERE src IS NOT NULL AND dst IS NOT NULL)"""


def build_graph_ctes(pages: str, links: str) -> str:
    """Build the CTEs `pages`, `resolved` (with duplicate links), `links` (deduplicated) and `degrees`."""
    return f"""
    pages AS MATERIALIZED (SELECT * FROM {pages}),
    resolved AS MATERIALIZED (
        SELECT * FROM {links} WHERE src IN (SELECT page_id FROM pages) AND dst IN (SELECT page_id FROM pages)),
    links AS MATERIALIZED (SELECT DISTINCT src, dst FROM resolved),
    degrees AS (
        SELECT *, (SELECT count(*) FROM links WHERE dst = page_id) AS in_degree,
                  (SELECT count(*) FROM links WHERE src = page_id) AS out_degree
        FROM pages)"""


STORED_GRAPH = build_graph_ctes("page_nodes", "page_links")
EXPORTED_GRAPH = build_graph_ctes(EXPORTED_PAGES, EXPORTED_LINKS)


def select_parsed_messages(messages: str) -> str:
    """Return SQL that parses messages into census columns, plus `bad_column`, `is_well_formed` and `is_clean`."""
    bad_column_cases = join_sql(
        (f"WHEN {name} IS NULL THEN '{name}'" for name in INTEGER_COLUMNS), " "
    )
    return f"""(
    SELECT *, CASE {bad_column_cases} END AS bad_column,
           coalesce(len(fields) = 16 AND bad_column IS NULL, false) AS is_well_formed,
           is_well_formed AND {IS_KNOWN} AS is_clean
    FROM (SELECT *, {cast_fields(CENSUS_TYPES)}
          FROM (SELECT *, string_split({strip_whitespace("TRY(decode(payload))")}, ',') AS fields FROM {messages})))"""


MESSAGES = select_parsed_messages("""(
    SELECT *, row_number() OVER (ORDER BY partition_id, msg_offset) - 1 AS ordinal, ordinal // 7000 + 1 AS batch_id
    FROM (SELECT DISTINCT * FROM census_messages))""")
