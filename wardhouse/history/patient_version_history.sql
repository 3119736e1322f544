SELECT patient_key, patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY effective_start_date, patient_key)::INT AS version_number,
       count(*) OVER (PARTITION BY patient_id) AS version_count,
       phone, email, effective_start_date, effective_end_date, is_current
FROM dim_patient
