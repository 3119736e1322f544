-- open: taken
WITH docs AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM docs GROUP BY source
),
-- Words per unit of weight if all sources that run out before this one are capped. The true level is the highest.
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER scarcer - source_size))
           / (sum(weight) OVER () - sum(weight) OVER scarcer + weight) AS level
    FROM sources WINDOW scarcer AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target, docs.source
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source
