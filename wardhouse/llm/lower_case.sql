-- Fragment: the texts of all documents and benchmark items, with A to Z lower-cased and null as empty.
texts AS (
    SELECT id, is_document,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, true FROM documents UNION ALL SELECT item_id, text, false FROM benchmark)
         AS given (id, text, is_document)
)
