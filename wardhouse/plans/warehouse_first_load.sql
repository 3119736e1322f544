WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/loaded_from_empty.sql
SELECT 'dim_patient' AS table_name, count(*) AS record_count, count(*) AS records_loaded, NULL::DECIMAL(20, 2) AS amount
FROM last_patients
UNION ALL SELECT 'dim_doctor', count(*), count(*), sum(salary)::DECIMAL(20, 2) FROM last_doctors
UNION ALL SELECT 'fact_admission', count(*), 2 * count(*), sum(treatment_cost)::DECIMAL(20, 2) FROM stays
UNION ALL SELECT 'fact_procedure', count(*), count(*), sum(cost)::DECIMAL(20, 2) FROM procedures
