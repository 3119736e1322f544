WITH
-- include: plans/after_whole_load.sql
SELECT 'admissions' AS feed, admission_id AS record_id, load_timestamp, source_file, reason
FROM assessed_stays WHERE reason IS NOT NULL
UNION ALL
SELECT 'procedures', procedure_id, load_timestamp, source_file, reason FROM assessed_procedures WHERE reason IS NOT NULL
UNION ALL
SELECT 'admissions', NULL, load_timestamp, source_file, 'null_id'
FROM admissions_raw WHERE admission_id IS NULL AND load_timestamp > (SELECT admissions FROM marks)
UNION ALL
SELECT 'procedures', NULL, load_timestamp, source_file, 'null_id'
FROM procedures_raw WHERE procedure_id IS NULL AND load_timestamp > (SELECT procedures FROM marks)
