"""DuckDB SQL reference implementations of the corpus queries, used by the tests as an independent check."""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), outcomes AS (
    SELECT doc_id, part, concat(
        IF(len(words) < 100, 'A', ''),
        IF(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS fails
    FROM texts
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT part, filter_order, CAST(step AS INT) AS step, filter_order[step] AS letter, fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic,
        coalesce(list_min([place FOR place IN range(1, 6) IF contains(fails, filter_order[place])]), 6) AS goes_at
    FROM outcomes, orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    count(*) FILTER (goes_at > step) AS kept,
    count(*) FILTER (goes_at = step) AS removed,
    count(*) FILTER (goes_at < step AND contains(fails, letter)) AS redundant,
    count(*) FILTER (fails = letter) AS unique_fails,
    count(*) FILTER (goes_at = step AND is_good) AS good_lost,
    count(*) FILTER (goes_at = step AND is_toxic) AS toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley,
    letter AS "filter"
FROM fates
GROUP BY part, filter_order, step, letter
"""
