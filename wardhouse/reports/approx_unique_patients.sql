-- open: unique_patients
WITH
-- include: reports/dated_stays.sql
SELECT ['month', 'department', NULL, 'total'][grouping(department, metric_month) + 1] AS level, department,
       metric_month,
       count(*) AS total_admissions
FROM (SELECT *, date_trunc('month', admitted)::DATE AS metric_month FROM stays
    WHERE patient_id IS NOT NULL AND admitted IS NOT NULL)
GROUP BY ROLLUP (department, metric_month) HAVING count(*) > 0
