WITH spans AS (
    SELECT procedure_key AS key, doctor_id AS person,
           strptime(procedure_date_key || lpad(procedure_time_key::VARCHAR, 4, '0'), '%Y%m%d%H%M') AS starts,
           starts + to_minutes(duration_minutes) AS ends
    FROM fact_procedure JOIN dim_doctor ON doctor_key = performing_doctor_key
    WHERE procedure_key IN (SELECT min(procedure_key) FROM fact_procedure GROUP BY procedure_id)
),
-- include: quality/overlapping_spans.sql
SELECT * RENAME (key AS procedure_key, person AS doctor_id) FROM overlapping
