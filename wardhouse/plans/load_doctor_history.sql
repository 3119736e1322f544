-- open: doctor_key
WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
,
changed AS (
    SELECT DISTINCT doctor_id FROM last_doctors s JOIN dim_doctor d USING (doctor_id)
    WHERE d.is_current AND NOT (s.salary = d.salary AND s.department = d.department AND s.phone = d.phone
                                AND s.email = d.email AND s.specialization = d.specialization)
),
expired AS (FROM dim_doctor SEMI JOIN changed USING (doctor_id) WHERE is_current)
SELECT * EXCLUDE (doctor_key) FROM dim_doctor ANTI JOIN expired USING (doctor_key)
UNION ALL
SELECT * EXCLUDE (doctor_key) REPLACE (TIMESTAMP '2025-05-31 21:59:59' AS effective_end_date, false AS is_current,
                                       TIMESTAMP '2025-05-31 22:00:00' AS updated_date)
FROM expired
UNION ALL
SELECT * EXCLUDE (load_timestamp, source_file), TIMESTAMP '2025-05-31 22:00:00' AS clock, NULL, true, clock, clock
FROM last_doctors WHERE doctor_id IN (FROM changed) OR doctor_id NOT IN (SELECT doctor_id FROM dim_doctor)
