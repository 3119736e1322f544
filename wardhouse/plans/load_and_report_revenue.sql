WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/loaded_from_empty.sql
,
pairs AS (
    SELECT department, patient_id AS patient, treatment_cost, procedure_id AS performed, cost
    FROM stays JOIN last_doctors USING (doctor_id) LEFT JOIN procedures USING (admission_id)
    WHERE admission_date >= DATE '2025-03-01'
)
-- include: reports/revenue_over_pairs.sql
