WITH used (table_name, column_name, kind, value) AS (
    SELECT 'admissions_raw', 'patient_id', 'patient id', patient_id FROM admissions_raw
    UNION ALL SELECT 'admissions_raw', 'doctor_id', 'doctor id', doctor_id FROM admissions_raw
    UNION ALL SELECT 'procedures_raw', 'admission_id', 'stay id', admission_id FROM procedures_raw
    UNION ALL SELECT 'procedures_raw', 'performing_doctor_id', 'doctor id', performing_doctor_id FROM procedures_raw
    UNION ALL SELECT 'fact_admission', 'patient_key', 'patient key', patient_key::VARCHAR FROM fact_admission
    UNION ALL SELECT 'fact_admission', 'doctor_key', 'doctor key', doctor_key::VARCHAR FROM fact_admission
    UNION ALL SELECT 'fact_procedure', 'admission_key', 'stay key', admission_key::VARCHAR FROM fact_procedure
    UNION ALL SELECT 'fact_procedure', 'performing_doctor_key', 'doctor key', performing_doctor_key::VARCHAR
    FROM fact_procedure
),
known (kind, value) AS (
    SELECT 'patient id', patient_id FROM patients_raw UNION SELECT 'patient id', patient_id FROM dim_patient
    UNION SELECT 'doctor id', doctor_id FROM doctors_raw UNION SELECT 'doctor id', doctor_id FROM dim_doctor
    UNION SELECT 'stay id', admission_id FROM admissions_raw UNION SELECT 'stay id', admission_id FROM fact_admission
    UNION SELECT 'patient key', patient_key::VARCHAR FROM dim_patient
    UNION SELECT 'doctor key', doctor_key::VARCHAR FROM dim_doctor
    UNION SELECT 'stay key', admission_key::VARCHAR FROM fact_admission
)
SELECT table_name, column_name, value AS missing_value, count(*) AS row_count
FROM used ANTI JOIN known USING (kind, value) WHERE value IS NOT NULL GROUP BY ALL
