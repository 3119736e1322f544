WITH
-- include: reports/dated_stays.sql
,
billed AS (
    SELECT department, year(admitted)::INT AS year, month(admitted)::INT AS month, patient_id, treatment_cost,
           (SELECT count(*) FROM fact_procedure p WHERE p.admission_key = stays.admission_key) AS procedures,
           (SELECT sum(cost) FROM fact_procedure p WHERE p.admission_key = stays.admission_key) AS cost
    FROM stays WHERE admitted IS NOT NULL
)
SELECT CASE grouping(department, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'department'
    ELSE 'total' END AS level,
       department, year, month, count(*) AS total_admissions, count(DISTINCT patient_id) AS unique_patients,
       coalesce(sum(treatment_cost), 0)::DECIMAL(20, 2) AS treatment_revenue,
       sum(procedures)::BIGINT AS total_procedures,
       coalesce(sum(cost), 0)::DECIMAL(20, 2) AS procedure_revenue
FROM billed GROUP BY ROLLUP (department, year, month) HAVING count(*) > 0
