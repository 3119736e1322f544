WITH RECURSIVE
-- include: history/patient_states.sql
,
versions AS (
    SELECT 1 AS version_number, * FROM states
    QUALIFY load_timestamp = min(load_timestamp) OVER (PARTITION BY patient_id)
    UNION ALL
    SELECT v.version_number + 1, s.*
    FROM versions v JOIN states s ON s.patient_id = v.patient_id AND s.load_timestamp > v.load_timestamp
    WHERE NOT (s.phone = v.phone AND s.email = v.email AND s.address_line1 = v.address_line1 AND s.city = v.city
               AND s.state = v.state AND s.zip_code = v.zip_code AND s.insurance_provider = v.insurance_provider
               AND s.emergency_contact_name = v.emergency_contact_name
                   AND s.emergency_contact_phone = v.emergency_contact_phone)
    QUALIFY s.load_timestamp = min(s.load_timestamp) OVER (PARTITION BY s.patient_id)
)
SELECT patient_id, * EXCLUDE (patient_id, load_timestamp), load_timestamp AS effective_start_date,
       lead(load_timestamp)
           OVER (PARTITION BY patient_id ORDER BY version_number) - INTERVAL 1 SECOND AS effective_end_date,
       effective_end_date IS NULL AS is_current
FROM versions
