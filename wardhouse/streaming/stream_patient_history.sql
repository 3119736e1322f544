WITH
-- include: history/patient_states.sql
,
opening AS (
    SELECT *, json_array(phone, email, address_line1, city, state, zip_code, insurance_provider, emergency_contact_name,
                         emergency_contact_phone)::VARCHAR AS tracked
    FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY patient_id ORDER BY load_timestamp)
)
SELECT patient_id, load_timestamp AS effective_start_date, * EXCLUDE (patient_id, load_timestamp, tracked),
       lead(load_timestamp)
           OVER (PARTITION BY patient_id ORDER BY load_timestamp) - INTERVAL 1 SECOND AS effective_end_date,
       effective_end_date IS NULL AS is_current
FROM opening
