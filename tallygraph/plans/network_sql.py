"""DuckDB SQL equivalents of the exact queries in `tallygraph.plans.network`. They enumerate all pairs, so use small data."""

from __future__ import annotations

from tallygraph.plans.inputs_sql import EXPORTED_GRAPH, STORED_GRAPH


def build_shortest_paths_cte(name: str, sources: str, edges: str = "links") -> str:
    """Build a recursive CTE of `hops` and `n_paths` from each `start` to every reachable `page_id`, including itself."""
    return f"""
    {name}(start, page_id, hops, n_paths) USING KEY (start, page_id) AS (
        SELECT page_id, page_id, 0, CAST(1 AS DOUBLE) FROM {sources}
        UNION
        SELECT frontier.start, dst, min(hops) + 1, sum(n_paths)
        FROM {name} frontier JOIN {edges} ON src = frontier.page_id
        WHERE NOT EXISTS (FROM recurring.{name} seen WHERE seen.start = frontier.start AND seen.page_id = dst)
        GROUP BY frontier.start, dst)"""


def build_components_cte(name: str, edges: str = "links") -> str:
    """Build the CTEs that compute each page's strongly connected `component` and `component_size`."""
    return f"""
    {name}_reach(start, page_id) AS (
        SELECT page_id, page_id FROM pages
        UNION
        SELECT start, dst FROM {name}_reach JOIN {edges} ON src = page_id),
    {name} AS MATERIALIZED (
        SELECT there.start AS page_id, min(there.page_id) AS component, count(*) AS component_size
        FROM {name}_reach there JOIN {name}_reach back ON back.start = there.page_id AND back.page_id = there.start
        GROUP BY there.start)"""


def select_most_viewed(n: int) -> str:
    return f"(FROM pages WHERE isfinite(pageview_share) ORDER BY pageview_share DESC, page_id LIMIT {n})"


# Compute each page's brute-force betweenness and its incoming and outgoing closeness from the `paths` CTE.
CENTRALITY_CTES = """
    trips AS MATERIALIZED (FROM paths WHERE hops > 0),
    carried AS (
        SELECT head.page_id, sum(head.n_paths * tail.n_paths / whole.n_paths) AS betweenness
        FROM trips head JOIN trips tail ON tail.start = head.page_id
        JOIN trips whole
            ON whole.start = head.start AND whole.page_id = tail.page_id AND whole.hops = head.hops + tail.hops
        GROUP BY head.page_id),
    centrality AS (
        SELECT page_id, coalesce(betweenness, 0) AS betweenness,
               coalesce(n_in, 0) AS n_reaching, coalesce(n_in / hops_in, 0) AS closeness_in,
               coalesce(n_out, 0) AS n_reached, coalesce(n_out / hops_out, 0) AS closeness_out
        FROM pages LEFT JOIN carried USING (page_id)
        LEFT JOIN (SELECT page_id, count(*) AS n_in, sum(hops) AS hops_in FROM trips GROUP BY ALL) USING (page_id)
        LEFT JOIN (SELECT start AS page_id, count(*) AS n_out, sum(hops) AS hops_out FROM trips GROUP BY ALL)
            USING (page_id))"""

_STORED_COMPONENTS = (
    f"WITH RECURSIVE {STORED_GRAPH}, {build_components_cte('components')}"
)
_EXPORTED_CENTRALITY = f"WITH RECURSIVE {EXPORTED_GRAPH}, {build_shortest_paths_cte('paths', 'pages')}, {CENTRALITY_CTES}"

EXPORTED_METRICS = f"""
{_EXPORTED_CENTRALITY}, {build_components_cte("components")},
metrics AS (
    SELECT *, closeness_in AS closeness FROM degrees JOIN components USING (page_id) JOIN centrality USING (page_id))"""

STRONG_COMPONENTS = f"{_STORED_COMPONENTS} SELECT * FROM components"

COMPONENT_MEMBERS = f"""
{_STORED_COMPONENTS}
SELECT component, piece_no, list(page_id ORDER BY page_id) AS members, component_size
FROM (SELECT *, (row_number() OVER (PARTITION BY component ORDER BY page_id) - 1) // 1000 AS piece_no FROM components)
GROUP BY component, piece_no, component_size"""

COMPONENT_LINKS = f"""
{_STORED_COMPONENTS}
SELECT tail.component AS src_component, head.component AS dst_component, count(*) AS n_links,
       tail.component_size AS src_size, head.component_size AS dst_size
FROM links JOIN components tail ON tail.page_id = src JOIN components head ON head.page_id = dst
WHERE tail.component <> head.component GROUP BY ALL"""

BOW_TIE_REGIONS = f"""
{_STORED_COMPONENTS},
core AS (SELECT component FROM components ORDER BY component_size DESC, component LIMIT 1),
joined(page_id) AS (
    FROM core
    UNION
    SELECT dst FROM joined JOIN (FROM links UNION SELECT dst, src FROM links) ON src = page_id)
SELECT page_id,
       CASE WHEN component IN (FROM core) THEN 'core'
            WHEN page_id IN (SELECT start FROM components_reach WHERE page_id IN (FROM core)) THEN 'in'
            WHEN page_id IN (SELECT page_id FROM components_reach WHERE start IN (FROM core)) THEN 'out'
            WHEN page_id IN (FROM joined) THEN 'attached'
            ELSE 'detached' END AS region
FROM components"""

PAGE_CHAINS = f"""
WITH RECURSIVE {STORED_GRAPH},
steps AS MATERIALIZED (FROM links WHERE src <> dst),
chained AS MATERIALIZED (
    SELECT src FROM steps GROUP BY src HAVING count(*) = 1
    INTERSECT
    SELECT dst FROM steps GROUP BY dst HAVING count(*) = 1),
inner_steps AS MATERIALIZED (FROM steps WHERE src IN (FROM chained) AND dst IN (FROM chained)),
onwards(page_id, later) AS (
    SELECT src, src FROM chained
    UNION
    SELECT page_id, dst FROM onwards JOIN inner_steps ON src = later)
SELECT page_id, coalesce(min(later) FILTER (later NOT IN (SELECT src FROM inner_steps)), min(later)) AS chain_end,
       count(*) OVER (PARTITION BY chain_end) AS chain_length
FROM onwards GROUP BY page_id QUALIFY chain_length > 1"""

COMPONENTS_REFRESH = f"""
{_STORED_COMPONENTS},
old_links AS MATERIALIZED (SELECT DISTINCT src, dst FROM resolved WHERE coalesce(added_at < '2024-03-01', true)),
{build_components_cte("earlier", "old_links")}
SELECT page_id, earlier.component AS component_before, components.component AS component_after,
       components.component_size > earlier.component_size AS grew
FROM earlier JOIN components USING (page_id)"""

HOP_DISTANCES = f"""
WITH RECURSIVE {STORED_GRAPH}, {build_shortest_paths_cte("paths", select_most_viewed(10))}
SELECT start AS source_id, page_id, hops, n_paths FROM paths"""

ENTRY_PAGE_CLOSENESS = f"""
WITH RECURSIVE {STORED_GRAPH}, {build_shortest_paths_cte("paths", select_most_viewed(100), "(SELECT dst AS src, src AS dst FROM links)")}
SELECT start AS page_id, count(*) - 1 AS n_reaching, CAST(sum(hops) AS BIGINT) AS total_hops, max(hops) AS max_hops,
       coalesce(n_reaching / nullif(total_hops, 0), 0) AS closeness
FROM paths GROUP BY start"""

BETWEENNESS_CENTRALITY = (
    f"{_EXPORTED_CENTRALITY} SELECT page_id, betweenness FROM centrality"
)

CLOSENESS_CENTRALITY = (
    f"{_EXPORTED_CENTRALITY} SELECT * EXCLUDE (betweenness) FROM centrality"
)

GRAPH_METRICS_JOB = f"""
{EXPORTED_METRICS} SELECT page_id, in_degree, out_degree, component, betweenness, closeness FROM metrics"""
