WITH
-- include: reports/dated_stays.sql
SELECT day::DATE AS full_date, dayname(day) AS day_name, count(*) - count(discharged) AS current_occupancy,
       count(admitted) AS total_admissions, avg(length_of_stay_days) AS avg_length_of_stay
FROM generate_series(DATE '2024-05-02', DATE '2025-12-31', INTERVAL 1 DAY) days (day) LEFT JOIN stays ON admitted = day
GROUP BY day
