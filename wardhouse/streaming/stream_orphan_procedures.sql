SELECT DISTINCT procedure_id, admission_id, load_timestamp
FROM procedures_raw p ANTI JOIN fact_admission USING (admission_id)
WHERE procedure_id IS NOT NULL AND load_timestamp IS NOT NULL AND NOT EXISTS (
    FROM admissions_raw a WHERE a.admission_id = p.admission_id
    AND a.load_timestamp BETWEEN p.load_timestamp - INTERVAL 90 DAY AND p.load_timestamp + INTERVAL 24 HOUR
)
