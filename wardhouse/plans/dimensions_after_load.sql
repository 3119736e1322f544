-- Fragment: both dimensions after a default load at 2025-05-31 22:00. New keys are one valid choice.
changed_patients AS (
    SELECT DISTINCT patient_id FROM last_patients s JOIN dim_patient d USING (patient_id)
    WHERE d.is_current AND NOT (
        s.phone = d.phone AND s.email = d.email AND s.address_line1 = d.address_line1 AND s.city = d.city
        AND s.state = d.state AND s.zip_code = d.zip_code AND s.insurance_provider = d.insurance_provider
        AND s.emergency_contact_name = d.emergency_contact_name
        AND s.emergency_contact_phone = d.emergency_contact_phone)
),
expired_patients AS (FROM dim_patient SEMI JOIN changed_patients USING (patient_id) WHERE is_current),
patients_after AS (
    FROM dim_patient ANTI JOIN expired_patients USING (patient_key)
    UNION ALL
    SELECT * REPLACE (TIMESTAMP '2025-05-31 21:59:59' AS effective_end_date, false AS is_current,
                      TIMESTAMP '2025-05-31 22:00:00' AS updated_date)
    FROM expired_patients
    UNION ALL
    SELECT (SELECT coalesce(max(patient_key), 0) FROM dim_patient) + row_number() OVER (ORDER BY patient_id),
           * EXCLUDE (load_timestamp, source_file), TIMESTAMP '2025-05-31 22:00:00' AS clock, NULL, true, clock, clock
    FROM last_patients
    WHERE patient_id IN (FROM changed_patients) OR patient_id NOT IN (SELECT patient_id FROM dim_patient)
),
doctors_after AS (
    FROM dim_doctor
    UNION ALL
    SELECT (SELECT coalesce(max(doctor_key), 0) FROM dim_doctor) + row_number() OVER (ORDER BY doctor_id),
           * EXCLUDE (load_timestamp, source_file), TIMESTAMP '2025-05-31 22:00:00' AS clock, NULL, true, clock, clock
    FROM last_doctors ANTI JOIN dim_doctor USING (doctor_id)
)
