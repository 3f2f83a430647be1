"""DuckDB reference SQL for the `tallygraph.plans.edits` queries that do not fit a model."""

from __future__ import annotations

import itertools

from tallygraph.plans.inputs_sql import STORED_GRAPH, join_sql
from tallygraph.plans.network_sql import EXPORTED_METRICS
from tallygraph.schemas import DEGREE_FEATURES, EDITS_FROM_GRAPH_TASK, PAGE_FEATURES

PAGE_FEATURE_TABLE = f"""
{EXPORTED_METRICS},
types AS (
    SELECT page_type, CAST(row_number() OVER (ORDER BY count(*) DESC, page_type) - 1 AS INT) AS type_code
    FROM pages WHERE page_type IS NOT NULL GROUP BY page_type)
SELECT page_id, type_code, louvain_community, {join_sql(PAGE_FEATURES)},
       in_degree, out_degree, component, betweenness, closeness, num_edits
FROM metrics LEFT JOIN types USING (page_type)"""

# The pages from `edit_regression_by_position_job` with all features, excluding predictions.
PAGES_BY_POSITION = f"""
SELECT *, row_number() OVER (ORDER BY page_id) - 1 AS ordinal,
       CASE WHEN {join_sql((f"{name} IS NULL" for name in EDITS_FROM_GRAPH_TASK.columns), " OR ")} THEN 'skipped'
            WHEN CAST('0x' || md5('1:' || page_id)[1:8] AS BIGINT) % 10000 >= 7000 THEN 'test' ELSE 'train' END AS side
FROM ({PAGE_FEATURE_TABLE})"""

_CORRELATION_QUERIES = (
    f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_pages,
           IF(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM measured WHERE isfinite({a}) AND isfinite({b})"""
    for a, b in itertools.combinations(
        sorted([*PAGE_FEATURES, *DEGREE_FEATURES, "num_edits"]), 2
    )
)
PAGE_FEATURE_CORRELATIONS = f"""
WITH {STORED_GRAPH}, measured AS MATERIALIZED (FROM degrees) {join_sql(_CORRELATION_QUERIES, " UNION ALL ")}"""
