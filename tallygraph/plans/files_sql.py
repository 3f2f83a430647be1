"""DuckDB reference SQL for the `tallygraph.plans.files` queries."""

from __future__ import annotations

from tallygraph.plans.inputs_sql import (
    CENSUS_TYPES,
    CSV_FIELDS,
    DECIMAL_PATTERN,
    DELIVERED_RECORDS,
    EXPORTED_GRAPH,
    EXPORTED_LINKS,
    EXPORTED_PAGE_LINES,
    EXPORTED_PAGES,
    PAGE_TYPES,
    STORED_GRAPH,
    STRING_COLUMNS,
    select_data_lines,
    join_sql,
    try_cast_field,
)

CENSUS_CSV_LOAD = f"SELECT * FROM {DELIVERED_RECORDS}"

PAGE_TSV_LOAD = f"""
SELECT * EXCLUDE (n_given),
       CAST(n_given - ({join_sql((f"CAST({name} IS NOT NULL AS INT)" for name in PAGE_TYPES), " + ")}) AS INT)
           AS n_unreadable
FROM {EXPORTED_PAGE_LINES}"""

EDGE_LIST_LOAD = f"SELECT * FROM {EXPORTED_LINKS}"

CENSUS_SCHEMA_INFERENCE = f"""
SELECT file_id, CAST(field_no AS INT) AS field_no, string_split(header, ',')[field_no] AS column_name,
       CASE count(field)
           WHEN 0 THEN 'string'
           WHEN count({try_cast_field("field", "int")}) THEN 'int'
           WHEN count({try_cast_field("field", "bigint")}) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(field, '{DECIMAL_PATTERN}')) THEN 'double'
           ELSE 'string' END AS inferred_type,
       count(field) AS n_values, count(*) - count(field) AS n_empty
FROM (SELECT file_id, header, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no FROM {CSV_FIELDS})
GROUP BY file_id, header, field_no"""

LINK_FILE_AUDIT = f"""
WITH {EXPORTED_GRAPH},
sorted_out AS (
    SELECT file_id,
           CASE WHEN data.line_no IS NULL THEN 'header'
                WHEN parsed.src IS NULL THEN 'malformed'
                WHEN resolved.src IS NULL THEN 'dangling'
                WHEN row_number() OVER (PARTITION BY parsed.src, parsed.dst ORDER BY file_id, line_no) > 1
                    THEN 'repeated'
                ELSE 'new' END AS verdict
    FROM link_lines
    LEFT JOIN {select_data_lines("link_lines")} data USING (file_id, line_no)
    LEFT JOIN {EXPORTED_LINKS} parsed USING (file_id, line_no)
    LEFT JOIN resolved USING (file_id, line_no))
SELECT file_id, count(*) AS n_lines,
       count(*) FILTER (verdict = 'header') AS n_header,
       count(*) FILTER (verdict = 'malformed') AS n_malformed,
       count(*) FILTER (verdict = 'dangling') AS n_dangling,
       count(*) FILTER (verdict = 'repeated') AS n_repeated,
       count(*) FILTER (verdict = 'new') AS n_new
FROM sorted_out GROUP BY file_id"""

FIRST_LINKS = f"""
SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS ordinal, * FROM {EXPORTED_LINKS} QUALIFY ordinal < 17235"""

LINK_ONLY_GRAPH_LOAD = f"""
WITH links AS MATERIALIZED {EXPORTED_LINKS}
SELECT page_id, page_id BETWEEN 0 AND 1975 AS declared,
       (SELECT count(*) FROM links WHERE src = page_id) AS n_links_out,
       (SELECT count(*) FROM links WHERE dst = page_id) AS n_links_in
FROM (SELECT range AS page_id FROM range(1976) UNION SELECT src FROM links UNION SELECT dst FROM links)"""

GRAPH_LOAD_JOB = f"""
WITH {EXPORTED_GRAPH}
SELECT page_id,
       (SELECT count(*) FROM resolved WHERE src = page_id) AS n_links_out,
       (SELECT count(*) FROM resolved WHERE dst = page_id) AS n_links_in,
       (SELECT count(*) FROM resolved WHERE src = page_id AND dst = src) AS n_self_links
FROM pages"""

CENSUS_DELIVERY_UPSERT = f"""
WITH latest AS (
    SELECT {join_sql(CENSUS_TYPES)} FROM {DELIVERED_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY x ORDER BY file_id DESC, line_no DESC) = 1),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM census_records)
SELECT *, IF(x IN (SELECT x FROM census_records), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM census_records WHERE x NOT IN (SELECT x FROM changed)"""

PAGE_ATTRIBUTE_UPSERT = f"""
SELECT {join_sql(f"coalesce(fresh.{name}, stored.{name}) AS {name}" for name in PAGE_TYPES)},
       CASE WHEN stored.page_id IS NULL THEN 'inserted' WHEN fresh.page_id IS NULL THEN 'kept' ELSE 'merged' END
           AS action
FROM page_nodes stored FULL JOIN {EXPORTED_PAGES} fresh ON stored.page_id = fresh.page_id"""

GRAPH_STORE_MERGE = f"""
WITH exported AS (SELECT page_id FROM {EXPORTED_PAGES}),
pages AS (SELECT page_id FROM exported UNION SELECT page_id FROM page_nodes),
links AS (
    SELECT src, dst, 'export' AS origin FROM {EXPORTED_LINKS} WHERE src IN (FROM exported)
    UNION ALL
    SELECT src, dst, 'store' FROM page_links WHERE src NOT IN (FROM exported))
SELECT src, dst, count(*) AS n_links, origin
FROM links WHERE src IN (FROM pages) AND dst IN (FROM pages) GROUP BY ALL"""

GRAPH_VERSION_CHANGES = f"""
WITH {STORED_GRAPH},
exported AS MATERIALIZED (SELECT page_id FROM {EXPORTED_PAGES}),
new_pages AS MATERIALIZED (FROM exported UNION SELECT page_id FROM pages),
new_links AS MATERIALIZED (
    SELECT src, dst FROM {EXPORTED_LINKS} WHERE src IN (FROM exported) AND dst IN (FROM new_pages)
    UNION
    FROM links WHERE src NOT IN (FROM exported)),
counted AS (
    SELECT page_id, (SELECT count(*) FROM (FROM new_links EXCEPT FROM links) WHERE src = page_id) AS n_added,
           (SELECT count(*) FROM (FROM links EXCEPT FROM new_links) WHERE src = page_id) AS n_removed,
           (SELECT count(*) FROM (FROM links INTERSECT FROM new_links) WHERE src = page_id) AS n_kept
    FROM new_pages)
SELECT page_id, CASE WHEN page_id NOT IN (SELECT page_id FROM pages) THEN 'added'
                     WHEN n_added + n_removed > 0 THEN 'relinked' ELSE 'unchanged' END AS change,
       n_added, n_removed, n_kept
FROM counted"""

# Partitions and offsets are assigned by the publisher, so this query covers only the message contents.
PUBLISHED_LINES = f"""
SELECT 'test' AS topic, line_text || chr(10) AS payload_text, strlen(line_text) + 1 AS n_bytes
FROM {select_data_lines("census_lines")}"""

_SERIALIZED_FIELDS = (
    (
        f"""IF(regexp_matches({name}, '^$|[,"\\r\\n]'), '"' || replace({name}, '"', '""') || '"', {name})"""
        if name in STRING_COLUMNS
        else f"CAST({name} AS VARCHAR)"
    )
    for name in CENSUS_TYPES
)
CENSUS_TABLE_TO_TOPIC = f"""
SELECT x, 'test' AS topic,
       concat_ws(',', {join_sql(f"coalesce({field}, '')" for field in _SERIALIZED_FIELDS)}) || chr(10) AS payload_text,
       strlen(payload_text) AS n_bytes
FROM census_records"""

ORDERED_DEGREE_EXPORT = f"""
WITH {STORED_GRAPH}
SELECT row_number() OVER (ORDER BY page_id) - 1 AS ordinal, concat_ws(',', page_id, in_degree, out_degree) AS line_text
FROM degrees"""
