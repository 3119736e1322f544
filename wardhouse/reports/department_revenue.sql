WITH pairs AS (
    SELECT department, patient_key AS patient, treatment_cost, procedure_key AS performed, cost
    FROM fact_admission JOIN dim_doctor USING (doctor_key) LEFT JOIN fact_procedure USING (admission_key)
    WHERE is_current AND admission_date_key BETWEEN 20240301 AND 20251231
)
-- include: reports/revenue_over_pairs.sql
