WITH events (kind, doctor_key, date_key, time_key, minutes) AS (
    SELECT 'in', doctor_key, admission_date_key, admission_time_key, NULL FROM fact_admission
    UNION ALL
    SELECT 'out', doctor_key, discharge_date_key, discharge_time_key, NULL FROM fact_admission
    UNION ALL
    SELECT 'procedure', performing_doctor_key, procedure_date_key, procedure_time_key, duration_minutes
    FROM fact_procedure
)
SELECT department, dayname(strptime(date_key::VARCHAR, '%Y%m%d')) AS day_name,
       CASE WHEN time_key BETWEEN 700 AND 1459 THEN 'Day' WHEN time_key BETWEEN 1500 AND 2259 THEN 'Evening'
           ELSE 'Night' END AS shift,
       count(*) FILTER (kind = 'in') AS admissions, count(*) FILTER (kind = 'out') AS discharges,
       count(*) FILTER (kind = 'procedure') AS procedures,
       coalesce(sum(minutes) FILTER (minutes > 0), 0)::BIGINT AS procedure_minutes
FROM events LEFT JOIN dim_doctor USING (doctor_key)
WHERE date_key IS NOT NULL AND time_key IS NOT NULL GROUP BY ALL
