-- open: forecast_admissions
WITH
-- include: reports/dated_stays.sql
,
days AS (
    SELECT department,
           unnest(generate_series(DATE '2024-04-01', DATE '2024-04-28', INTERVAL 1 DAY))::DATE AS forecast_date
    FROM (SELECT DISTINCT department FROM stays WHERE admitted BETWEEN DATE '2023-03-01' AND DATE '2024-03-31')
)
SELECT days.*, count(admitted) AS actual_admissions
FROM days LEFT JOIN stays ON stays.department IS NOT DISTINCT FROM days.department AND admitted = forecast_date
GROUP BY ALL
