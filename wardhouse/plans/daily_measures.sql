-- Fragment: the daily summary for each metric_date in days.
pairs AS (
    SELECT strptime(admission_date_key::VARCHAR, '%Y%m%d') AS admitted,
           strptime(discharge_date_key::VARCHAR, '%Y%m%d') AS discharged,
           s.created_date::DATE AS loaded, admission_type AS kind, length_of_stay_days AS nights, treatment_cost,
           procedure_key
    FROM fact_admission s LEFT JOIN fact_procedure USING (admission_key)
)
SELECT metric_date::DATE AS metric_date,
       count(*) FILTER (loaded = metric_date) AS total_admissions,
       count(*) FILTER (discharged = metric_date) AS total_discharges,
       count(admitted) - count(discharged) AS current_occupancy,
       ((200 * sum(nights) + sign(sum(nights)) * count(nights)) // (2 * count(nights)) * 0.01)::DECIMAL(18, 2)
           AS average_length_of_stay,
       sum(treatment_cost)::DECIMAL(20, 2) AS total_revenue,
       count(procedure_key) AS total_procedures,
       count(*) FILTER (loaded = metric_date AND kind = 'Emergency') AS emergency_admissions,
       count(*) FILTER (loaded = metric_date AND kind = 'Elective') AS elective_admissions
FROM days LEFT JOIN pairs ON admitted <= metric_date
GROUP BY 1
