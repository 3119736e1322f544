WITH
-- include: reports/dated_stays.sql
SELECT room_number, day::DATE AS occupancy_date, count(*) AS stays
FROM stays JOIN generate_series(DATE '2023-03-01', DATE '2024-05-31', INTERVAL 1 DAY) days (day)
    ON day >= admitted AND day < coalesce(discharged, DATE '9999-01-01')
WHERE room_number IS NOT NULL GROUP BY 1, 2
