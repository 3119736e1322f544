WITH
-- include: reports/dated_stays.sql
,
stay_days AS (
    SELECT department, admitted, discharged,
           unnest(generate_series(DATE '2023-03-01', DATE '2024-05-31', INTERVAL 1 DAY))::DATE AS census_date
    FROM stays WHERE admitted IS NOT NULL AND (discharged IS NULL OR discharged >= admitted)
)
SELECT department, census_date, count(*) FILTER (admitted = census_date) AS admissions,
       count(*) FILTER (discharged = census_date) AS discharges,
       count(*) FILTER (admitted <= census_date AND (discharged IS NULL OR discharged > census_date)) AS occupancy
FROM stay_days GROUP BY ALL
