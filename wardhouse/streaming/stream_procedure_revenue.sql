WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
SELECT procedure_date::DATE AS procedure_day, procedure_code, count(*) AS procedure_count,
       sum(cost)::DECIMAL(20, 2) AS total_revenue
FROM last_procedures WHERE load_timestamp IS NOT NULL AND year(procedure_date) BETWEEN 2023 AND 2025 GROUP BY ALL
