WITH
-- include: llm/lower_case.sql
,
docs AS (SELECT id AS doc_id, words FROM texts WHERE is_document),
items AS (SELECT id AS item_id, words FROM texts WHERE NOT is_document),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM passages JOIN windows USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit_words, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
