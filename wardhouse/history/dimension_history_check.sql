WITH stored (table_name, business_id, key, starts, ends, is_current) AS (
    SELECT 'dim_patient', patient_id, patient_key, effective_start_date, effective_end_date, is_current FROM dim_patient
    UNION ALL
    SELECT 'dim_doctor', doctor_id, doctor_key, effective_start_date, effective_end_date, is_current FROM dim_doctor
),
counted AS (
    SELECT table_name, business_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
           count(*) FILTER (coalesce(ends, TIMESTAMP 'infinity') > should_end) AS "overlaps",
           count(*) FILTER (ends < should_end) AS gaps,
           count(*) FILTER (ends < starts OR is_current IS NULL OR (is_current AND ends IS NOT NULL)
                            OR (NOT is_current AND ends IS NULL)) AS bad_rows
    FROM (SELECT *, lead(starts)
        OVER (PARTITION BY table_name, business_id ORDER BY starts, key) - INTERVAL 1 SECOND AS should_end FROM stored)
    GROUP BY ALL
)
FROM counted WHERE current_versions <> 1 OR "overlaps" + gaps + bad_rows > 0
