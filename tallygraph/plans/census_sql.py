"""DuckDB reference SQL for the `tallygraph.plans.census` queries that do not depend on fitted trees."""

from __future__ import annotations

from tallygraph.plans import files_sql
from tallygraph.plans.inputs_sql import (
    CENSUS_TYPES,
    CLEAN_RECORDS,
    DELIVERED_RECORDS,
    INTEGER_COLUMNS,
    IS_CLEAN,
    STRING_COLUMNS,
    FEATURE_VECTOR,
    join_category_codes,
    dictionary,
    join_sql,
    with_unseen_codes,
)

CENSUS_CLEAN = f"SELECT * EXCLUDE (x) FROM {CLEAN_RECORDS}"

_IS_MISSING = {
    name: (
        f"coalesce({name} = '?', true)"
        if name in ("occupation", "native_country")
        else f"({name} IS NULL)"
    )
    for name in CENSUS_TYPES
    if name != "x"
}
_AUDIT_QUERIES = (f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (n_missing = 0) AS n_clean,
           count(*) FILTER ({name} IS NULL) AS n_null, count(*) FILTER (CAST({name} AS VARCHAR) = '?') AS n_question,
           count(*) FILTER (n_missing = 1 AND {is_missing}) AS n_sole_cause,
           count(DISTINCT {name}) FILTER (n_missing = 0) AS n_distinct_clean
    FROM records""" for name, is_missing in _IS_MISSING.items())
CENSUS_CLEANING_AUDIT = f"""
WITH records AS (
    SELECT *, {join_sql((f"CAST({is_missing} AS INT)" for is_missing in _IS_MISSING.values()), " + ")} AS n_missing
    FROM census_records)
{join_sql(_AUDIT_QUERIES, " UNION ALL ")}"""

CENSUS_TRAIN_TEST_SPLIT = f"""
SELECT x, CAST(CAST('0x' || md5('1:' || x)[1:8] AS BIGINT) % 10000 AS INT) AS bucket,
       IF(bucket < 8000, 'train', 'test') AS side, income
FROM {CLEAN_RECORDS}"""

CATEGORY_DICTIONARY = f"SELECT * FROM {dictionary(CLEAN_RECORDS)}"

CENSUS_FEATURE_VECTORS = f"""
WITH codes AS MATERIALIZED {dictionary(CLEAN_RECORDS)}
SELECT x, {FEATURE_VECTOR} AS features, CAST(income_code AS DOUBLE) AS label FROM {join_category_codes(CLEAN_RECORDS)}"""

ENCODE_NEW_FILES = f"""
WITH codes AS MATERIALIZED {dictionary(CLEAN_RECORDS)},
counted AS (
    SELECT *, {join_sql((f"CAST({name}_code IS NULL AS INT)" for name in STRING_COLUMNS[:-1]), " + ")} AS n_unseen
    FROM {join_category_codes(f"(SELECT * FROM {DELIVERED_RECORDS} WHERE {IS_CLEAN})")})
SELECT file_id, line_no, {FEATURE_VECTOR} AS features, CAST(income_code AS DOUBLE) AS label, n_unseen
FROM {with_unseen_codes("counted", STRING_COLUMNS[:-1])}"""

DICTIONARY_VERSION_CHANGES = f"""
WITH merged AS MATERIALIZED (FROM ({files_sql.CENSUS_DELIVERY_UPSERT}) WHERE {IS_CLEAN})
SELECT column_name, category, earlier.code AS old_code, later.code AS new_code,
       CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'dropped'
            WHEN old_code <> new_code THEN 'moved' ELSE 'same' END AS change
FROM {dictionary(CLEAN_RECORDS)} earlier FULL JOIN {dictionary("merged")} later USING (column_name, category)"""


def _build_bin_ctes(sample_size: int) -> str:
    """Build CTEs for the clean `records` and the numeric feature `bins`, excluding each feature's lowest bin."""
    numeric_cols = join_sql(INTEGER_COLUMNS[1:])
    return f"""
    WITH records AS MATERIALIZED {CLEAN_RECORDS},
    drawn AS (
        SELECT {numeric_cols}, count(*) AS n FROM records GROUP BY {numeric_cols}
        ORDER BY md5('1:' || concat_ws(',', {numeric_cols}))[1:8], {numeric_cols} LIMIT {sample_size}),
    weighed AS (
        SELECT column_name, number, least(41 * sum(n), sum(sum(n)) OVER (PARTITION BY column_name)) AS weight
        FROM (UNPIVOT drawn ON {numeric_cols} INTO NAME column_name VALUE number) GROUP BY column_name, number),
    placed AS (
        SELECT *, IF(count(*) OVER whole <= 41, number,
                     41 * (2 * sum(weight) OVER upwards - weight) // (2 * sum(weight) OVER whole)) AS place
        FROM weighed WINDOW whole AS (PARTITION BY column_name), upwards AS (PARTITION BY column_name ORDER BY number)),
    edges AS (
        SELECT column_name, number / 2 + lag(number) OVER upwards / 2 AS lower_edge FROM placed
        WINDOW upwards AS (PARTITION BY column_name ORDER BY number) QUALIFY place > lag(place) OVER upwards),
    bins AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY lower_edge) AS bin_no FROM edges)"""


def build_model_bins_query(sample_size: int) -> str:
    numeric_cols = join_sql(INTEGER_COLUMNS[1:])
    return f"""{_build_bin_ctes(sample_size)}
    SELECT cells.column_name, CAST(coalesce(bin_no, 0) AS INT) AS bin_no, lower_edge, count(*) AS n_records,
           count(*) FILTER (income <> (SELECT income FROM records GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1))
               AS n_class1
    FROM (UNPIVOT records ON {numeric_cols} INTO NAME column_name VALUE number) cells
    ASOF LEFT JOIN bins ON cells.column_name = bins.column_name AND number >= lower_edge
    GROUP BY 1, 2, 3"""


INCOME_MODEL_BINS = build_model_bins_query(20_000)

INCOME_DELIVERY_DRIFT = f"""{_build_bin_ctes(20_000)},
sides AS MATERIALIZED (
    SELECT {join_sql(CENSUS_TYPES)}, false AS is_new FROM records
    UNION ALL SELECT {join_sql(CENSUS_TYPES)}, true FROM {DELIVERED_RECORDS} WHERE {IS_CLEAN}),
cells AS (
    SELECT numbers.column_name, CAST(coalesce(bin_no, 0) AS VARCHAR) AS cell, is_new
    FROM (UNPIVOT sides ON {join_sql(INTEGER_COLUMNS[1:])} INTO NAME column_name VALUE number) numbers
    ASOF LEFT JOIN bins ON numbers.column_name = bins.column_name AND number >= lower_edge
    UNION ALL
    SELECT column_name, IF(bool_and(is_new) OVER (PARTITION BY column_name, category), NULL, category), is_new
    FROM (UNPIVOT sides ON {join_sql(STRING_COLUMNS[:-1])} INTO NAME column_name VALUE category)),
counted AS (
    SELECT column_name, cell, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b FROM cells GROUP BY ALL),
shares AS (
    SELECT *, abs(a / sum(a) OVER whole - b / sum(b) OVER whole) AS gap,
           (2 * a + 1) / sum(2 * a + 1) OVER whole AS p, (2 * b + 1) / sum(2 * b + 1) OVER whole AS q
    FROM counted WINDOW whole AS (PARTITION BY column_name))
SELECT column_name, count(*) AS n_cells, CAST(sum(a) AS BIGINT) AS n_baseline, CAST(sum(b) AS BIGINT) AS n_new,
       CAST(sum(IF(cell IS NULL, b, 0)) AS BIGINT) AS n_unseen, sum(gap) / 2 AS moved_share,
       sum((q - p) * ln(q / p)) AS stability_index, stability_index >= 0.1 AS is_shifted
FROM shares GROUP BY column_name"""
