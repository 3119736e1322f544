-- Fragment: the department report over pairs of a stay and one of its procedures.
FROM pairs
SELECT department, count(DISTINCT patient) AS unique_patients, count(*) AS total_admissions,
       sum(treatment_cost)::DECIMAL(20, 2) AS total_revenue, avg(treatment_cost) AS avg_revenue_per_admission,
       sum(cost)::DECIMAL(20, 2) AS procedure_revenue, count(performed) AS total_procedures
GROUP BY ALL
