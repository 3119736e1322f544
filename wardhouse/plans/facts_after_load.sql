-- Fragment: both fact tables, and the fate of each candidate row, after a load at 2025-05-31 22:00
-- against patients_after and doctors_after. New keys are one valid choice.
-- include: plans/marks.sql
,
patient_keys AS (SELECT patient_id, max(patient_key) AS patient_key FROM patients_after WHERE is_current GROUP BY 1),
doctor_keys AS (SELECT doctor_id, max(doctor_key) AS doctor_key FROM doctors_after WHERE is_current GROUP BY 1),
assessed_stays AS (
    SELECT *,
           admission_id IN (SELECT admission_id FROM fact_admission) AS is_stored,
           CASE WHEN year(discharge_date) NOT BETWEEN 2023 AND 2025 THEN 'bad_discharge_date'
                WHEN admission_id IN (SELECT admission_id FROM fact_admission) THEN NULL
                WHEN patient_key IS NULL THEN 'no_patient'
                WHEN doctor_key IS NULL THEN 'no_doctor'
                WHEN coalesce(year(admission_date), 0) NOT BETWEEN 2023 AND 2025 THEN 'bad_date' END AS reason,
           strftime(discharge_date, '%Y%m%d')::INT AS out_day,
           strftime(time_bucket(INTERVAL 15 MINUTE, discharge_date), '%H%M')::INT AS out_time,
           (discharge_date::DATE - admission_date::DATE)::INT AS nights,
           TIMESTAMP '2025-05-31 22:00:00' AS clock
    FROM last_admissions LEFT JOIN patient_keys USING (patient_id) LEFT JOIN doctor_keys USING (doctor_id)
    WHERE load_timestamp > (SELECT admissions FROM marks)
),
accepted_stays AS (FROM assessed_stays WHERE reason IS NULL),
stays_after AS (
    FROM fact_admission ANTI JOIN accepted_stays USING (admission_id)
    UNION ALL
    SELECT f.* REPLACE (out_day AS discharge_date_key, out_time AS discharge_time_key, nights AS length_of_stay_days,
                        s.treatment_cost AS treatment_cost, s.insurance_claim_amount AS insurance_claim_amount,
                        clock AS updated_date)
    FROM fact_admission f JOIN accepted_stays s ON f.admission_id = s.admission_id
    UNION ALL
    SELECT (SELECT coalesce(max(admission_key), 0) FROM fact_admission) + row_number() OVER (ORDER BY admission_id),
           admission_id, patient_key, doctor_key, strftime(admission_date, '%Y%m%d')::INT,
           strftime(time_bucket(INTERVAL 15 MINUTE, admission_date), '%H%M')::INT, out_day, out_time, room_number,
           admission_type, diagnosis_code, diagnosis_description, treatment_cost, insurance_claim_amount, nights,
           clock, clock
    FROM accepted_stays WHERE NOT is_stored
),
assessed_procedures AS (
    SELECT s.*, admission_key, doctor_key,
           CASE WHEN admission_key IS NULL THEN 'no_stay'
                WHEN doctor_key IS NULL THEN 'no_doctor'
                WHEN coalesce(year(procedure_date), 0) NOT BETWEEN 2023 AND 2025 THEN 'bad_date' END AS reason
    FROM last_procedures s
    LEFT JOIN (SELECT admission_id, max(admission_key) AS admission_key FROM stays_after
        GROUP BY 1) USING (admission_id)
    LEFT JOIN doctor_keys ON doctor_id = performing_doctor_id
    WHERE load_timestamp > (SELECT procedures FROM marks)
        AND procedure_id NOT IN (SELECT procedure_id FROM fact_procedure)
),
procedures_after AS (
    FROM fact_procedure
    UNION ALL
    SELECT (SELECT coalesce(max(procedure_key), 0) FROM fact_procedure) + row_number() OVER (ORDER BY procedure_id),
           procedure_id, admission_key, strftime(procedure_date, '%Y%m%d')::INT,
           strftime(time_bucket(INTERVAL 15 MINUTE, procedure_date), '%H%M')::INT, doctor_key, procedure_code,
           procedure_name, duration_minutes, cost, TIMESTAMP '2025-05-31 22:00:00'
    FROM assessed_procedures WHERE reason IS NULL
)
