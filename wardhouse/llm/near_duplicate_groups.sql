WITH RECURSIVE
-- include: llm/lower_case.sql
,
docs AS (
    SELECT id AS doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS spaced FROM texts WHERE is_document
),
sets AS (
    SELECT doc_id, list_sort(list_distinct([
               array_to_string(spaced[i:i + 4], ' ') FOR i IN range(1, greatest(len(spaced) - 3, 2)) IF len(spaced) > 0
           ])) AS shingles
    FROM docs
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(n_shingles = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
