WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
FROM last_admissions
JOIN (SELECT admission_id, count(*) AS staged_rows FROM admissions_raw GROUP BY 1) USING (admission_id)
