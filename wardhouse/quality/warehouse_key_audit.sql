WITH stored (table_name, record) AS (
    SELECT 'dim_patient', to_json(t) FROM dim_patient t UNION ALL SELECT 'dim_doctor', to_json(t) FROM dim_doctor t
    UNION ALL SELECT 'fact_admission', to_json(t) FROM fact_admission t
    UNION ALL SELECT 'fact_procedure', to_json(t) FROM fact_procedure t
),
cells AS (
    SELECT table_name, column_name, ordinal_position AS place, record IS NOT NULL AS is_real,
           record ->> column_name AS value, regexp_extract(column_name, '([a-z]+)_key$', 1) AS kind
    FROM information_schema.columns LEFT JOIN stored USING (table_name)
    WHERE table_name IN ('dim_patient', 'dim_doctor', 'fact_admission', 'fact_procedure')
),
parents (kind, key) AS (
    SELECT 'patient', patient_key FROM dim_patient UNION SELECT 'doctor', doctor_key FROM dim_doctor
    UNION SELECT 'admission', admission_key FROM fact_admission
    UNION SELECT 'time', range FROM range(2400) WHERE range % 100 IN (0, 15, 30, 45)
    UNION SELECT 'date', strftime(range, '%Y%m%d')::INT FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
)
SELECT table_name, 'not null ' || column_name AS constraint_name,
       count(*) FILTER (is_real AND value IS NULL) AS violations
FROM cells WHERE place <= 2 OR column_name = 'effective_start_date' GROUP BY ALL
UNION ALL
SELECT table_name, 'primary key ' || column_name, count(*) FILTER (uses > 1)
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, value) AS uses FROM cells WHERE place = 1) GROUP BY ALL
UNION ALL
SELECT table_name, 'foreign key ' || column_name, count(value) - count(key)
FROM cells LEFT JOIN parents ON parents.kind = cells.kind AND key::VARCHAR = value
WHERE place > 1 AND cells.kind <> '' GROUP BY ALL
