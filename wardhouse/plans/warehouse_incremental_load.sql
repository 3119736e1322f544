WITH
-- include: plans/totals_after_load.sql
SELECT table_name, 'SUCCESS' AS load_status, TIMESTAMP '2025-05-31 22:00:00' AS last_successful_load,
       records_loaded, record_count, amount::DECIMAL(20, 2) AS amount
FROM totals
