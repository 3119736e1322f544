WITH days (metric_date) AS (FROM generate_series(DATE '2023-03-01', DATE '2024-05-31', INTERVAL 1 DAY)),
-- include: plans/daily_measures.sql
