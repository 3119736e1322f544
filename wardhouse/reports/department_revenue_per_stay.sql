WITH stays AS (
    SELECT admission_key, department, patient_key, treatment_cost, count(procedure_key) AS procedures, sum(cost) AS cost
    FROM fact_admission JOIN dim_doctor USING (doctor_key) LEFT JOIN fact_procedure USING (admission_key)
    WHERE admission_date_key BETWEEN 20240301 AND 20251231 GROUP BY ALL
)
SELECT department, count(DISTINCT patient_key) AS unique_patients, count(*) AS total_admissions,
       sum(treatment_cost)::DECIMAL(20, 2) AS total_revenue, avg(treatment_cost) AS avg_revenue_per_admission,
       sum(cost)::DECIMAL(20, 2) AS procedure_revenue, sum(procedures)::BIGINT AS total_procedures
FROM stays GROUP BY ALL
