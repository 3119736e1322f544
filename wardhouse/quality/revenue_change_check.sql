WITH monthly AS (
    SELECT department, strptime((admission_date_key // 100)::VARCHAR, '%Y%m')::DATE AS metric_month,
           sum(treatment_cost)::DECIMAL(20, 2) AS revenue
    FROM fact_admission JOIN dim_doctor USING (doctor_key) WHERE admission_date_key IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue,
       (m.revenue - p.revenue)::DOUBLE / nullif(abs(p.revenue), 0)::DOUBLE AS relative_change,
       coalesce(abs(relative_change) > 0.5, false) AS flagged
FROM monthly m LEFT JOIN monthly p ON p.department IS NOT DISTINCT FROM m.department
    AND p.metric_month + INTERVAL 1 MONTH = m.metric_month
