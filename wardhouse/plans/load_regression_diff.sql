WITH
-- include: plans/after_whole_load.sql
,
pairs (table_name, key_column, old_row, new_row) AS (
    SELECT 'dim_patient', 'patient_key', to_json(b), to_json(a)
    FROM dim_patient b FULL JOIN patients_after a ON a.patient_key = b.patient_key
    UNION ALL
    SELECT 'dim_doctor', 'doctor_key', to_json(b), to_json(a)
    FROM dim_doctor b FULL JOIN doctors_after a ON a.doctor_key = b.doctor_key
    UNION ALL
    SELECT 'fact_admission', 'admission_key', to_json(b), to_json(a)
    FROM fact_admission b FULL JOIN stays_after a ON a.admission_key = b.admission_key
    UNION ALL
    SELECT 'fact_procedure', 'procedure_key', to_json(b), to_json(a)
    FROM fact_procedure b FULL JOIN procedures_after a ON a.procedure_key = b.procedure_key
),
cells AS (
    SELECT table_name, column_name,
           (old_row ->> key_column) IS NOT NULL AS was_there, (new_row ->> key_column) IS NOT NULL AS is_there,
           (old_row ->> column_name) IS DISTINCT FROM (new_row ->> column_name) AS differs
    FROM information_schema.columns LEFT JOIN pairs USING (table_name)
    WHERE table_name IN ('dim_patient', 'dim_doctor', 'fact_admission', 'fact_procedure') AND ordinal_position > 1
)
SELECT table_name, column_name,
       count(*) FILTER (was_there AND is_there AND differs) AS changed_rows,
       count(*) FILTER (is_there AND NOT was_there) AS added_rows,
       count(*) FILTER (was_there AND NOT is_there) AS removed_rows
FROM cells GROUP BY ALL
