SELECT performing_doctor_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM procedures_raw WHERE performing_doctor_id IS NOT NULL GROUP BY 1 QUALIFY 100 * estimated_rows >= total_rows
