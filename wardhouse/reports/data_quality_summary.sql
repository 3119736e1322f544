FROM data_quality_audit
SELECT table_name, check_name, check_result, count(audit_id) AS check_count, max(check_date) AS last_check_date
WHERE check_date >= TIMESTAMP '2024-05-24 23:10:00'
GROUP BY ALL
