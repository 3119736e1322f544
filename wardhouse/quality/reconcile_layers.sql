WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
,
staged (feed, id, amount) AS (
    SELECT 'patients', patient_id, NULL FROM last_patients UNION ALL SELECT 'doctors', doctor_id, salary
    FROM last_doctors
    UNION ALL SELECT 'admissions', admission_id, treatment_cost FROM last_admissions
    UNION ALL SELECT 'procedures', procedure_id, cost FROM last_procedures
),
stored (feed, id, amount, key) AS (
    SELECT 'patients', patient_id, NULL, patient_key FROM dim_patient
    UNION ALL SELECT 'doctors', doctor_id, salary, doctor_key FROM dim_doctor
    UNION ALL SELECT 'admissions', admission_id, treatment_cost, admission_key FROM fact_admission
    UNION ALL SELECT 'procedures', procedure_id, cost, procedure_key FROM fact_procedure
),
ids AS (
    SELECT feed, s.id IS NOT NULL AS is_staged, l.id IS NOT NULL AS is_loaded, is_staged AND is_loaded AS in_both,
           s.amount AS sent, l.amount AS kept
    FROM staged s FULL JOIN (FROM stored QUALIFY key = max(key) OVER (PARTITION BY feed, id)) l USING (feed, id)
)
SELECT feed, staged_rows, (SELECT count(*) FROM stored WHERE stored.feed = feeds.feed) AS loaded_rows,
       count(*) FILTER (in_both) AS ids_in_both, count(*) FILTER (NOT is_loaded) AS ids_only_staged,
       count(*) FILTER (NOT is_staged) AS ids_only_loaded,
       (sum(sent) FILTER (in_both))::DECIMAL(20, 2) AS staged_amount,
       (sum(kept) FILTER (in_both))::DECIMAL(20, 2) AS loaded_amount,
       count(*) FILTER (in_both AND sent IS DISTINCT FROM kept) AS amount_mismatches
FROM (VALUES
    ('patients', (SELECT count(*) FROM patients_raw)), ('doctors', (SELECT count(*) FROM doctors_raw)),
    ('admissions', (SELECT count(*) FROM admissions_raw)), ('procedures', (SELECT count(*) FROM procedures_raw))
) feeds (feed, staged_rows) LEFT JOIN ids USING (feed)
GROUP BY feeds.feed, staged_rows
