-- open: segment
WITH
-- include: reports/dated_stays.sql
,
ages AS (SELECT patient_id, (2024 - year(last(date_of_birth ORDER BY patient_key)))::INT AS age FROM dim_patient
    GROUP BY 1)
SELECT patient_id, age, count(*) AS stays, coalesce(sum(treatment_cost), 0)::DECIMAL(20, 2) AS total_cost
FROM stays JOIN ages USING (patient_id) WHERE age BETWEEN 0 AND 110 GROUP BY ALL
