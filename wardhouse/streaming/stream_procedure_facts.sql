SELECT procedure_id, admission_id, strftime(procedure_date, '%Y%m%d')::INT AS procedure_date_key,
       strftime(time_bucket(INTERVAL 15 MINUTE, procedure_date), '%H%M')::INT AS procedure_time_key,
       performing_doctor_key, procedure_code, procedure_name, duration_minutes, cost, load_timestamp
FROM procedures_raw ANTI JOIN fact_procedure USING (procedure_id)
JOIN (SELECT doctor_id, max(doctor_key) AS performing_doctor_key FROM dim_doctor WHERE is_current GROUP BY 1)
    ON doctor_id = performing_doctor_id
WHERE procedure_id IS NOT NULL AND load_timestamp IS NOT NULL AND year(procedure_date) BETWEEN 2023 AND 2025
-- include: plans/first_of_each_procedure.sql
