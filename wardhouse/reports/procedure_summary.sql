FROM fact_procedure
SELECT procedure_name, procedure_code, count(procedure_key) AS procedure_count,
       sum(cost)::DECIMAL(20, 2) AS total_revenue,
       avg(cost) AS avg_cost, trunc(avg(duration_minutes))::INT AS avg_duration_minutes,
       count(DISTINCT performing_doctor_key) AS doctors_performing
WHERE procedure_date_key BETWEEN 20231201 AND 20251231
GROUP BY ALL
