WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
,
stored AS (FROM dim_patient WHERE is_current QUALIFY patient_key = max(patient_key) OVER (PARTITION BY patient_id)),
pairs AS (
    SELECT d.patient_id, to_json(d) AS old_row, to_json(s) AS new_row,
           unnest(json_keys(to_json(s))[2:14]) AS column_name
    FROM stored d JOIN last_patients s ON s.patient_id = d.patient_id
)
SELECT patient_id, column_name, old_row ->> column_name AS old_value, new_row ->> column_name AS new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared'
            WHEN rtrim(lower(old_value), ' ') = rtrim(lower(new_value), ' ') THEN 'cosmetic'
                ELSE 'changed' END AS change_kind,
       change_kind IN ('cosmetic', 'changed')
           AND column_name NOT IN ('first_name', 'last_name', 'date_of_birth', 'gender') AS opens_version
FROM pairs WHERE old_value IS DISTINCT FROM new_value
