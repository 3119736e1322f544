WITH states (table_name, business_id, state) AS (
    SELECT 'patients_raw', patient_id, to_json(t)
    FROM (SELECT * EXCLUDE (load_timestamp, source_file) FROM patients_raw) t
    UNION ALL
    SELECT 'doctors_raw', doctor_id, to_json(t) FROM (SELECT * EXCLUDE (load_timestamp, source_file) FROM doctors_raw) t
    UNION ALL
    SELECT 'admissions_raw', admission_id, to_json(t)
    FROM (SELECT * EXCLUDE (load_timestamp, source_file) FROM admissions_raw) t
    UNION ALL
    SELECT 'procedures_raw', procedure_id, to_json(t)
    FROM (SELECT * EXCLUDE (load_timestamp, source_file) FROM procedures_raw) t
    UNION ALL
    SELECT 'fact_admission', admission_id, to_json(t)
    FROM (SELECT * EXCLUDE (admission_key, created_date, updated_date) FROM fact_admission) t
    UNION ALL
    SELECT 'fact_procedure', procedure_id, to_json(t)
    FROM (SELECT * EXCLUDE (procedure_key, created_date) FROM fact_procedure) t
)
SELECT table_name, business_id, count(*) AS row_count, count(DISTINCT state) AS distinct_states
FROM states WHERE business_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
