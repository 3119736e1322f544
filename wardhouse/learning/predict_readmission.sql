-- open: risk
WITH
-- include: reports/readmissions.sql
SELECT admission_key, returned AS readmitted FROM outcomes
WHERE discharged BETWEEN DATE '2024-03-01' AND DATE '2024-05-01'
