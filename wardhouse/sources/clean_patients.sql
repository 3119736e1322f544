WITH trimmed AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (date_of_birth, load_timestamp)), E' \t\r\n'), ''), date_of_birth,
           load_timestamp
    FROM patients_raw
)
SELECT patient_id, first_name, last_name, date_of_birth, gender,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone, lower(email) AS email,
       address_line1, city, state, zip_code, insurance_provider, emergency_contact_name,
       nullif(regexp_replace(emergency_contact_phone, '[^0-9]', '', 'g'), '') AS emergency_contact_phone,
       load_timestamp, source_file
FROM trimmed
