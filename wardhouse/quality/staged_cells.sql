-- Fragment: every value of the four feeds as text, with one null cell for each column of an empty feed.
staged (table_name, record) AS (
    SELECT 'patients_raw', to_json(t) FROM patients_raw t UNION ALL SELECT 'doctors_raw', to_json(t) FROM doctors_raw t
    UNION ALL SELECT 'admissions_raw', to_json(t) FROM admissions_raw t
    UNION ALL SELECT 'procedures_raw', to_json(t) FROM procedures_raw t
),
cells AS (
    SELECT table_name, column_name, ordinal_position, data_type = 'VARCHAR' AS is_text, record IS NOT NULL AS is_real,
           record ->> column_name AS value
    FROM information_schema.columns LEFT JOIN staged USING (table_name)
    WHERE table_name IN ('patients_raw', 'doctors_raw', 'admissions_raw', 'procedures_raw')
)
