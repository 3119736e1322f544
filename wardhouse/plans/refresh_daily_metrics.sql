WITH days (metric_date) AS (VALUES (DATE '2024-05-28')),
-- include: plans/daily_measures.sql
