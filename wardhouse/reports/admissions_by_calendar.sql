WITH
-- include: reports/dated_stays.sql
SELECT year(admitted)::INT AS year, quarter(admitted)::INT AS quarter, isodow(admitted) >= 6 AS is_weekend,
       ['Night', 'Morning', 'Afternoon', 'Evening'][hour(admitted_at) // 6 + 1] AS hour_description,
       count(*) AS total_admissions, count(*) FILTER (admission_type = 'Emergency') AS emergency_admissions,
       avg(length_of_stay_days) AS avg_length_of_stay
FROM stays WHERE admitted_at IS NOT NULL GROUP BY ALL
