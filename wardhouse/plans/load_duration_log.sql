-- open: started_at, finished_at, duration_seconds
WITH
-- include: plans/totals_after_load.sql
,
summarised_departments AS (
    SELECT DISTINCT department FROM stays_after JOIN doctors_after USING (doctor_key)
    WHERE is_current AND admission_date_key // 100 = 202505
)
SELECT step_number, step_name, 'SUCCESS' AS status, records::BIGINT AS records
FROM (VALUES
    (1, 'Data Quality Checks', 3),
    (2, 'Dimension Loading', (SELECT sum(records_loaded) FROM totals WHERE table_name IN ('patients', 'doctors'))),
    (3, 'Fact Loading', (SELECT sum(records_loaded) FROM totals WHERE table_name IN ('admissions', 'procedures'))),
    (4, 'Analytics Population', (SELECT 1 + count(*) FROM summarised_departments))
) steps (step_number, step_name, records)
