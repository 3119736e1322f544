WITH
-- include: plans/marks.sql
,
unloaded (feed, record_id, stamp, mark) AS (
    SELECT 'admissions', admission_id, load_timestamp, (SELECT admissions FROM marks)
    FROM admissions_raw ANTI JOIN fact_admission USING (admission_id)
    UNION ALL
    SELECT 'procedures', procedure_id, load_timestamp, (SELECT procedures FROM marks)
    FROM procedures_raw ANTI JOIN fact_procedure USING (procedure_id)
)
SELECT feed, record_id, count(*) AS staged_rows, count(*) - count(stamp) AS unstamped_rows, max(stamp) AS last_stamp
FROM unloaded WHERE record_id IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (stamp > mark) = 0
