"""DuckDB SQL for the final results of the `tallygraph.plans.streams` queries that do not train a model."""

from __future__ import annotations

from tallygraph.plans.inputs_sql import (
    CENSUS_TYPES,
    INTEGER_COLUMNS,
    MESSAGES,
    STORED_GRAPH,
    STRING_COLUMNS,
    FEATURE_VECTOR,
    join_category_codes,
    select_data_lines,
    dictionary,
    cast_fields,
    join_sql,
    select_parsed_messages,
    with_unseen_codes,
)
from tallygraph.schemas import CENSUS_SCHEMA

_RECORD_COLUMNS = join_sql(CENSUS_TYPES)
_TOPIC_CTES = f"messages AS MATERIALIZED {MESSAGES}, clean AS (SELECT * FROM messages WHERE is_clean)"

STREAM_INGEST_RECORDS = f"SELECT partition_id, msg_offset, sent_at, {_RECORD_COLUMNS} FROM {MESSAGES} WHERE is_well_formed"

TOPIC_BACKFILL_RECORDS = STREAM_INGEST_RECORDS

STREAM_QUARANTINE = f"""
SELECT partition_id, msg_offset,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN fields IS NULL THEN 'bad_utf8'
            WHEN len(fields) <> 16 THEN 'field_count' ELSE 'bad_integer' END AS reason,
       octet_length(payload) AS n_bytes, CAST(len(fields) AS INT) AS n_fields,
       IF(len(fields) = 16, bad_column, NULL) AS bad_column
FROM {MESSAGES} WHERE NOT is_well_formed"""

CENSUS_FILE_TO_STREAM_JOB = f"""
SELECT {_RECORD_COLUMNS} FROM {select_parsed_messages(f"(SELECT encode(line_text) AS payload FROM {select_data_lines('census_lines')})")}
WHERE is_clean"""

STREAM_LATEST_RECORD_UPSERT = f"""
SELECT {_RECORD_COLUMNS}, sent_at, count(*) OVER (PARTITION BY x) AS n_versions FROM {MESSAGES} WHERE is_well_formed
QUALIFY row_number() OVER (PARTITION BY x ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1"""

STREAM_HOURLY_HEALTH = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (NOT is_well_formed) AS n_malformed,
       count(*) FILTER (is_well_formed AND NOT is_clean) AS n_missing,
       count(*) FILTER (is_clean) AS n_clean,
       count(*) FILTER (is_clean AND income = 'high') AS n_high
FROM {MESSAGES} GROUP BY hour_start"""

STREAM_RUNNING_DICTIONARY = f"""
WITH {_TOPIC_CTES}
SELECT column_name, category, count(*) AS n_records, min(sent_at) AS first_sent_at,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS INT) AS code
FROM (UNPIVOT clean ON {join_sql(STRING_COLUMNS)} INTO NAME column_name VALUE category)
GROUP BY column_name, category"""

TOPIC_OFFSET_AUDIT = """
WITH placed AS (
    SELECT *, lag(msg_offset) OVER earlier AS previous_offset, max(sent_at) OVER earlier AS latest_sent
    FROM (SELECT partition_id, msg_offset, sent_at, count(*) AS n FROM census_messages GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT partition_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (msg_offset - previous_offset > 1) AS n_gaps,
       CAST(coalesce(sum(msg_offset - previous_offset - 1), 0) AS BIGINT) AS n_missing,
       count(*) FILTER (sent_at < latest_sent - INTERVAL 10 MINUTES) AS n_late
FROM placed GROUP BY partition_id"""

STREAM_COUNT_BATCHES = f"""
SELECT partition_id, msg_offset, ordinal, batch_id, batch_id = max(batch_id) OVER () AS is_holdout FROM {MESSAGES}"""

STREAM_PARTITION_BATCHES = f"""
SELECT partition_id, batch_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS n_messages, count(*) FILTER (is_clean) AS n_clean, count(*) = 7000 AS is_full
FROM (SELECT *, (row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1) // 7000 + 1 AS batch_no
      FROM {MESSAGES})
GROUP BY partition_id, batch_no"""

STREAM_BOUNDED_INGEST = f"""
SELECT partition_id, count(*) FILTER (is_taken) AS n_taken, count(*) FILTER (NOT is_taken) AS n_left,
       max(msg_offset) FILTER (is_taken) AS last_taken_offset, min(msg_offset) FILTER (NOT is_taken) AS next_offset
FROM (SELECT *, ordinal < 48842 AS is_taken FROM {MESSAGES}) GROUP BY partition_id"""

STREAM_BATCH_FEATURES = f"""
WITH {_TOPIC_CTES}, codes AS MATERIALIZED {dictionary("clean", "batch_id,")}
SELECT partition_id, msg_offset, batch_id, {FEATURE_VECTOR} AS features, CAST(income_code AS DOUBLE) AS label
FROM {join_category_codes("clean", "codes.batch_id = r.batch_id")}"""

_MESSAGES_BY_ARRIVAL = select_parsed_messages("""(
    SELECT *, row_number() OVER (ORDER BY held_until, partition_id, msg_offset) - 1 AS arrival_no,
           arrival_no // 7000 + 1 AS batch_id
    FROM (SELECT *, max(sent_at) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS held_until
          FROM (SELECT DISTINCT * FROM census_messages)))""")

STREAM_LIVE_PREPARE_JOB = f"""
WITH clean AS MATERIALIZED (FROM {_MESSAGES_BY_ARRIVAL} WHERE is_clean), codes AS MATERIALIZED {dictionary("clean", "batch_id,")}
SELECT partition_id, msg_offset, batch_id, {FEATURE_VECTOR} AS features, CAST(income_code AS DOUBLE) AS label
FROM {join_category_codes("clean", "codes.batch_id = r.batch_id")}"""

# Per-batch counts for `stream_training_rounds_job`, excluding model evaluation metrics.
TRAINING_ROUND_BATCHES = f"""
WITH placed AS MATERIALIZED (
    SELECT arrival_no // 48842 + 1 AS round_no, CAST(arrival_no % 48842 // 7000 + 1 AS INT) AS batch_no,
           is_clean, income
    FROM {_MESSAGES_BY_ARRIVAL}),
commonest AS (
    SELECT round_no, income AS positive FROM placed WHERE is_clean GROUP BY round_no, income
    QUALIFY row_number() OVER (PARTITION BY round_no ORDER BY count(*) DESC, income) = 1)
SELECT round_no, batch_no, count(*) AS n_messages, count(*) FILTER (is_clean) AS n_clean,
       count(*) FILTER (is_clean AND income = positive) AS n_positive
FROM placed LEFT JOIN commonest USING (round_no) GROUP BY round_no, batch_no"""

_MESSAGE_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_INTEGER_PARSE_CHECKS = [
    f"({name} IS NOT NULL OR coalesce(fields[{CENSUS_SCHEMA.names.index(name) + 1}], '') = '')"
    for name in INTEGER_COLUMNS
]

STREAM_QUOTED_INGEST = rf"""
WITH records AS (
    SELECT DISTINCT partition_id, msg_offset, regexp_replace(TRY(decode(payload)), '\r?\n$', '') AS record
    FROM census_messages),
split AS (
    SELECT partition_id, msg_offset, [
        IF(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN regexp_extract_all(record || ',', '({_MESSAGE_FIELD_PATTERN}),', 1)] AS fields
    FROM records WHERE regexp_full_match(record, '(?:{_MESSAGE_FIELD_PATTERN})(?:,(?:{_MESSAGE_FIELD_PATTERN})){{15}}'))
SELECT * EXCLUDE (fields) FROM (SELECT *, {cast_fields(CENSUS_TYPES)} FROM split)
WHERE x IS NOT NULL AND {join_sql(_INTEGER_PARSE_CHECKS, " AND ")}"""

STREAM_SHARED_FEATURES = f"""
WITH {_TOPIC_CTES},
training AS (FROM clean WHERE batch_id < (SELECT max(batch_id) FROM messages)),
codes AS MATERIALIZED {dictionary("training")}
SELECT partition_id, msg_offset, batch_id, {FEATURE_VECTOR} AS features, CAST(income_code AS DOUBLE) AS label
FROM {with_unseen_codes(join_category_codes("clean"), STRING_COLUMNS)}"""

BATCH_CODE_CONFLICTS = f"""
WITH {_TOPIC_CTES}, codes AS MATERIALIZED {dictionary("clean", "batch_id,")},
grid AS (SELECT batch_id, unnest({STRING_COLUMNS}) AS column_name FROM (SELECT DISTINCT batch_id FROM messages)),
holdout AS (SELECT * EXCLUDE (batch_id) FROM codes WHERE batch_id = (SELECT max(batch_id) FROM messages)),
conflicts AS (
    SELECT * FROM grid JOIN holdout USING (column_name) ANTI JOIN codes USING (batch_id, column_name, category, code))
SELECT batch_id, column_name, coalesce(n_categories, 0) AS n_categories, coalesce(n_conflicts, 0) AS n_conflicts,
       CAST(coalesce(n_affected, 0) AS BIGINT) AS n_affected
FROM grid
LEFT JOIN (SELECT batch_id, column_name, count(*) AS n_categories FROM codes GROUP BY ALL) USING (batch_id, column_name)
LEFT JOIN (SELECT batch_id, column_name, count(*) AS n_conflicts, sum(n_records) AS n_affected
           FROM conflicts GROUP BY ALL) USING (batch_id, column_name)"""

BATCH_CATEGORY_DRIFT = f"""
WITH {_TOPIC_CTES},
overall AS (SELECT column_name, category, n_records / (SELECT count(*) FROM clean) AS share FROM {dictionary("clean")})
SELECT batch_id, column_name, n_clean, sum(abs(coalesce(n_records, 0) / n_clean - share)) / 2 AS distance
FROM (SELECT batch_id, count(*) AS n_clean, unnest({STRING_COLUMNS}) AS column_name FROM clean GROUP BY batch_id)
JOIN overall USING (column_name)
LEFT JOIN {dictionary("clean", "batch_id,")} USING (batch_id, column_name, category)
GROUP BY batch_id, column_name, n_clean"""

STREAM_LINK_DEGREES = f"""
WITH {STORED_GRAPH}
SELECT page_id, in_degree, out_degree, max(added_at) AS last_added_at
FROM degrees JOIN (SELECT unnest([src, dst]) AS page_id, added_at FROM resolved) USING (page_id)
GROUP BY ALL"""
