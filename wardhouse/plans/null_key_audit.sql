-- open: audit_id
WITH
-- include: plans/incomplete_rows.sql
,
counts AS (
    SELECT table_name, count(*) FILTER (incomplete) AS n
    FROM (VALUES ('patients_raw'), ('doctors_raw'), ('admissions_raw')) feeds (table_name)
    LEFT JOIN audited USING (table_name)
    GROUP BY 1
)
SELECT table_name, 'Null Key Fields Check' AS check_name, if(n > 0, 'FAILED', 'PASSED') AS check_result,
       n AS record_count,
       if(n > 0, format('Found {} records with null key fields', n), '') AS error_details,
       TIMESTAMP '2025-05-31 22:00:00' AS check_date
FROM counts
