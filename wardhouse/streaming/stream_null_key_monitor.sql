WITH
-- include: plans/incomplete_rows.sql
SELECT table_name, load_timestamp::DATE AS load_date, count(*) AS total_rows,
       count(*) FILTER (incomplete) AS record_count,
       if(record_count > 0, 'FAILED', 'PASSED') AS check_result
FROM audited GROUP BY 1, 2
