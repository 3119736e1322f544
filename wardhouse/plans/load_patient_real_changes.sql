-- open: patient_key
WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
,
folded AS (
    SELECT patient_id, patient_key IS NULL AS is_staged, to_json(list_transform(
        [phone, email, address_line1, city, state, zip_code, insurance_provider, emergency_contact_name,
         emergency_contact_phone], lambda value: lower(trim(value, ' ' || chr(9)))))::VARCHAR AS tracked
    FROM (FROM last_patients UNION ALL BY NAME FROM dim_patient WHERE is_current)
),
changed AS (
    SELECT patient_id FROM folded GROUP BY 1 HAVING bool_or(is_staged) AND count(DISTINCT tracked) > 1
),
expired AS (FROM dim_patient SEMI JOIN changed USING (patient_id) WHERE is_current)
SELECT * EXCLUDE (patient_key) FROM dim_patient ANTI JOIN expired USING (patient_key)
UNION ALL
SELECT * EXCLUDE (patient_key) REPLACE (TIMESTAMP '2025-05-31 21:59:59' AS effective_end_date, false AS is_current,
                                        TIMESTAMP '2025-05-31 22:00:00' AS updated_date)
FROM expired
UNION ALL
SELECT * EXCLUDE (load_timestamp, source_file), TIMESTAMP '2025-05-31 22:00:00' AS clock, NULL, true, clock, clock
FROM last_patients WHERE patient_id IN (FROM changed) OR patient_id NOT IN (SELECT patient_id FROM dim_patient)
