WITH summarised_stays AS (FROM fact_admission WHERE admission_date_key // 100 = 202405),
-- include: plans/department_measures.sql
FROM department_measures
