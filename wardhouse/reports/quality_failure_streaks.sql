WITH outcomes AS (
    SELECT *, count(*) FILTER (check_result = 'PASSED') OVER in_order AS passes, row_number() OVER in_order AS place,
           lead(check_date) OVER in_order AS next_date
    FROM data_quality_audit
    WHERE check_date IS NOT NULL AND check_result IN ('PASSED', 'FAILED')
    WINDOW in_order AS (PARTITION BY table_name, check_name ORDER BY check_date, audit_id)
)
SELECT first(audit_id ORDER BY place) AS first_audit_id, table_name, check_name, min(check_date) AS first_failed_at,
       max(check_date) AS last_failed_at, count(*) AS failed_checks, last(next_date ORDER BY place) AS recovered_at
FROM outcomes WHERE check_result = 'FAILED' GROUP BY table_name, check_name, passes
