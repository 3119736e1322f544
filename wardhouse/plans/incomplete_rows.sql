-- Fragment: every row of the three audited feeds, and whether it lacks a key field.
audited (table_name, load_timestamp, incomplete) AS (
    SELECT 'patients_raw', load_timestamp, patient_id || first_name || last_name IS NULL FROM patients_raw
    UNION ALL
    SELECT 'doctors_raw', load_timestamp, doctor_id || first_name || last_name || specialization IS NULL
    FROM doctors_raw
    UNION ALL
    SELECT 'admissions_raw', load_timestamp, admission_id || patient_id || doctor_id || admission_date IS NULL
    FROM admissions_raw
)
