-- Fragment: the department summary of every month in summarised_stays.
department_measures AS (
    SELECT department, strptime((admission_date_key // 100)::VARCHAR, '%Y%m')::DATE AS metric_month,
           count(*) AS total_admissions,
           ((200 * sum(length_of_stay_days) + sign(sum(length_of_stay_days)) * count(length_of_stay_days))
               // (2 * count(length_of_stay_days)) * 0.01)::DECIMAL(18, 2) AS average_length_of_stay,
           sum(treatment_cost)::DECIMAL(20, 2) AS total_revenue,
           if(avg(length_of_stay_days) < 3, 4.5, if(avg(length_of_stay_days) < 7, 4.2, 3.8))::DECIMAL(3, 2)
               AS patient_satisfaction_score,
           (0.05 * count(*))::DECIMAL(18, 2) AS readmission_rate
    FROM summarised_stays JOIN dim_doctor USING (doctor_key)
    WHERE is_current AND admission_date_key IS NOT NULL
    GROUP BY 1, 2
)
