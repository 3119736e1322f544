WITH
-- include: reports/readmissions.sql
SELECT department, date_trunc('month', discharged)::DATE AS discharge_month, count(*) AS discharges,
       count(*) FILTER (returned) AS readmitted, avg(returned::INT) AS readmission_rate
FROM outcomes WHERE discharged <= DATE '2024-05-01' GROUP BY ALL
