WITH
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
SELECT room_number, count(*) AS open_stays, count(*) FILTER (admission_type = 'Emergency') AS emergency_stays,
       min(admission_date) AS oldest_admission
FROM last_admissions WHERE load_timestamp IS NOT NULL AND discharge_date IS NULL GROUP BY ALL
