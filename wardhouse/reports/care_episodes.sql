WITH
-- include: reports/dated_stays.sql
,
spans AS (
    SELECT *, greatest(coalesce(discharged, DATE '2024-05-31'), admitted) AS ended
    FROM stays WHERE patient_id IS NOT NULL AND admitted IS NOT NULL
),
starts AS (
    SELECT DISTINCT patient_id, admitted AS episode_start FROM spans
    WHERE NOT EXISTS (FROM spans earlier WHERE earlier.patient_id = spans.patient_id
                      AND earlier.admitted < spans.admitted AND earlier.ended + 1 >= spans.admitted)
)
SELECT spans.patient_id, episode_start, max(ended) AS episode_end, count(*) AS stays,
       sum(treatment_cost)::DECIMAL(20, 2) AS total_cost, bool_or(discharged IS NULL) AS still_open
FROM spans ASOF JOIN starts ON spans.patient_id = starts.patient_id AND admitted >= episode_start
GROUP BY ALL
