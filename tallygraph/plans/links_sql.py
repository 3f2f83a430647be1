"""DuckDB SQL equivalents of the queries in `tallygraph.plans.links`."""

from __future__ import annotations

from tallygraph.plans.inputs_sql import STORED_GRAPH

PAGE_LOOKUP = """
SELECT lookup_id, asked.page_id, page.page_id IS NOT NULL AS found, page_name, page_type, created_at
FROM page_lookups asked LEFT JOIN page_nodes page ON asked.page_id = page.page_id"""

PAGE_NEIGHBORS = f"""
WITH {STORED_GRAPH},
around AS (
    SELECT src AS page_id, 'out' AS direction, dst AS neighbor_id FROM links
    UNION ALL
    SELECT dst, 'in', src FROM links)
SELECT around.*, page_name AS neighbor_name
FROM around JOIN pages ON pages.page_id = neighbor_id
WHERE around.page_id IN (SELECT page_id FROM page_lookups)"""

RESOLVE_LINKS = f"WITH {STORED_GRAPH} SELECT * FROM resolved"

GRAPH_INTEGRITY = """
WITH pairs AS (
    SELECT CASE WHEN src IS NULL OR dst IS NULL THEN 'null_end'
                WHEN NOT src_known AND NOT dst_known THEN 'both_unknown'
                WHEN NOT src_known THEN 'unknown_src'
                WHEN NOT dst_known THEN 'unknown_dst'
                WHEN src = dst THEN 'self_link'
                ELSE 'valid' END AS verdict, n
    FROM (SELECT *, src IN (SELECT page_id FROM page_nodes) AS src_known,
                    dst IN (SELECT page_id FROM page_nodes) AS dst_known
          FROM (SELECT src, dst, count(*) AS n FROM page_links GROUP BY ALL)))
SELECT verdict, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(n) AS n_pairs, coalesce(max(n), 0) AS max_repeats
FROM (SELECT unnest(['null_end', 'both_unknown', 'unknown_src', 'unknown_dst', 'self_link', 'valid']) AS verdict)
LEFT JOIN pairs USING (verdict)
GROUP BY verdict"""

DENSE_PAGE_NUMBERING = """
WITH numbering AS (SELECT page_id, row_number() OVER (ORDER BY page_id) - 1 AS no FROM page_nodes)
SELECT tail.no AS src_no, head.no AS dst_no, src, dst, count(*) AS n_links
FROM page_links JOIN numbering tail ON tail.page_id = src JOIN numbering head ON head.page_id = dst
GROUP BY ALL"""

NUMBERED_GRAPH_STORE = f"""
WITH {STORED_GRAPH} SELECT row_number() OVER (ORDER BY page_id) - 1 AS page_no, out_degree FROM degrees"""

PAGE_DEGREES = f"WITH {STORED_GRAPH} SELECT page_id, in_degree, out_degree FROM degrees"

DECLARED_IN_DEGREE_CHECK = f"""
WITH {STORED_GRAPH}
SELECT page_id, final_in_degree, in_degree, in_degree - final_in_degree AS difference
FROM degrees WHERE final_in_degree IS DISTINCT FROM in_degree"""

ADJACENCY_LISTS = f"""
WITH {STORED_GRAPH}
SELECT page_id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS targets, count(dst) AS n_targets
FROM pages LEFT JOIN resolved ON src = page_id GROUP BY page_id"""

DEGREE_DISTRIBUTION = f"""
WITH {STORED_GRAPH}
SELECT direction, degree, count(*) AS n_pages,
       CAST(sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) AS BIGINT) AS n_pages_at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)
GROUP BY direction, degree"""

MOST_LINKED_PAGES = f"""
WITH {STORED_GRAPH}
SELECT page_type, CAST(row_number() OVER (PARTITION BY page_type ORDER BY in_degree DESC, page_id) AS INT) AS place,
       page_id, page_name, in_degree
FROM degrees WHERE page_type IS NOT NULL QUALIFY place <= 10"""

COMMUNITY_LINK_SUMMARY = f"""
WITH {STORED_GRAPH},
ends AS (
    SELECT tail.louvain_community AS origin, head.louvain_community AS target
    FROM links JOIN pages tail ON tail.page_id = src JOIN pages head ON head.page_id = dst),
counted AS (
    SELECT *,
           (SELECT count(*) FROM ends WHERE origin = louvain_community AND target = origin) AS n_internal,
           (SELECT count(*) FROM ends WHERE origin = louvain_community AND target IS DISTINCT FROM origin) AS n_leaving,
           (SELECT count(*) FROM ends WHERE target = louvain_community AND target IS DISTINCT FROM origin) AS n_entering
    FROM (SELECT louvain_community, count(*) AS n_pages FROM pages WHERE louvain_community IS NOT NULL GROUP BY ALL))
SELECT *, n_internal / nullif(n_internal + n_leaving, 0) AS internal_share FROM counted"""
