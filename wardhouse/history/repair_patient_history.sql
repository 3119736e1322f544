WITH winners AS (
    SELECT patient_key, patient_id, effective_start_date,
           json_array(first_name, last_name, date_of_birth, gender, phone, email, address_line1, city, state, zip_code,
                      insurance_provider, emergency_contact_name, emergency_contact_phone)::VARCHAR AS attributes
    FROM dim_patient QUALIFY patient_key = max(patient_key) OVER (PARTITION BY patient_id, effective_start_date)
),
survivors AS (
    SELECT *, lead(effective_start_date)
        OVER (PARTITION BY patient_id ORDER BY effective_start_date) - INTERVAL 1 SECOND AS ends
    FROM (FROM winners
        QUALIFY attributes IS DISTINCT FROM lag(attributes)
            OVER (PARTITION BY patient_id ORDER BY effective_start_date))
)
SELECT d.patient_key, d.patient_id, s.patient_key AS surviving_key, s.effective_start_date, ends AS effective_end_date,
       ends IS NULL AS is_current,
       if(d.patient_key = s.patient_key, 0, (SELECT count(*) FROM fact_admission f WHERE f.patient_key = d.patient_key))
           AS stays_moved
FROM dim_patient d
ASOF JOIN survivors s ON s.patient_id = d.patient_id AND d.effective_start_date >= s.effective_start_date
