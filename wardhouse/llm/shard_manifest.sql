-- open: text_crc32, shard, slot, grown_shard
SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size, 'key' AS law FROM documents
