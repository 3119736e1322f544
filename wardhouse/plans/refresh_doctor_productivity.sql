WITH admitted AS (
    SELECT doctor_key, admission_date_key // 100 AS month, count(DISTINCT patient_key) AS patients,
           sum(treatment_cost) AS treatment
    FROM fact_admission GROUP BY ALL
),
performed AS (
    SELECT performing_doctor_key AS doctor_key, procedure_date_key // 100 AS month, count(*) AS procedures,
           sum(cost) AS cost,
           sum(duration_minutes) AS minutes, count(duration_minutes) AS timed
    FROM fact_procedure GROUP BY ALL
)
SELECT doctor_key, strptime(month::VARCHAR, '%Y%m')::DATE AS metric_month,
       coalesce(patients, 0) AS total_patients, coalesce(procedures, 0) AS total_procedures,
       (coalesce(treatment, 0) + coalesce(cost, 0))::DECIMAL(20, 2) AS total_revenue,
       ((200 * minutes + sign(minutes) * timed) // (2 * timed) * 0.01)::DECIMAL(18, 2) AS average_procedure_duration,
       NULL::DECIMAL(3, 2) AS patient_satisfaction_score
FROM admitted FULL JOIN performed USING (doctor_key, month)
WHERE doctor_key IS NOT NULL AND month IS NOT NULL
