-- Fragment: each feed's control totals after all four loaders.
-- include: plans/after_whole_load.sql
,
totals (table_name, records_loaded, record_count, amount) AS (
    SELECT 'patients', count(*) - (SELECT count(*) FROM dim_patient), count(*), NULL FROM patients_after
    UNION ALL
    SELECT 'doctors', count(*) - (SELECT count(*) FROM dim_doctor), count(*), sum(salary) FROM doctors_after
    UNION ALL
    SELECT 'admissions',
           count(*) - (SELECT count(*) FROM fact_admission)
               + count(*) FILTER (admission_id IN (SELECT admission_id FROM accepted_stays)),
           count(*), sum(treatment_cost)
    FROM stays_after
    UNION ALL
    SELECT 'procedures', count(*) - (SELECT count(*) FROM fact_procedure), count(*), sum(cost) FROM procedures_after
)
