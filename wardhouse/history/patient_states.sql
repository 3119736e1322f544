-- Fragment: one delivered state per patient and stamp.
states AS (
    SELECT * EXCLUDE (source_file) FROM patients_raw WHERE patient_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, load_timestamp ORDER BY
        first_name DESC, last_name DESC, date_of_birth DESC, gender DESC, phone DESC, email DESC, address_line1 DESC,
        city DESC, state DESC, zip_code DESC, insurance_provider DESC, emergency_contact_name DESC,
        emergency_contact_phone DESC) = 1
)
