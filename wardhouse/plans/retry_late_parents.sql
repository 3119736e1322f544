WITH patients AS (
    SELECT patient_id, min(load_timestamp) AS patient_from
    FROM (SELECT patient_id, load_timestamp FROM patients_raw UNION ALL SELECT patient_id, TIMESTAMP '-infinity'
        FROM dim_patient)
    GROUP BY 1
),
doctors AS (
    SELECT doctor_id, min(load_timestamp) AS doctor_from
    FROM (SELECT doctor_id, load_timestamp FROM doctors_raw UNION ALL SELECT doctor_id, TIMESTAMP '-infinity'
        FROM dim_doctor)
    GROUP BY 1
),
new_stays AS (
    SELECT admission_id, load_timestamp AS first_seen,
           if(patient_from IS NULL OR doctor_from IS NULL, NULL, greatest(first_seen, patient_from, doctor_from))
               AS ready_at
    FROM admissions_raw ANTI JOIN fact_admission USING (admission_id)
    LEFT JOIN patients USING (patient_id) LEFT JOIN doctors USING (doctor_id)
    WHERE admission_id IS NOT NULL AND load_timestamp IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY admission_id ORDER BY load_timestamp, patient_id NULLS FIRST, doctor_id NULLS FIRST) = 1
),
stays (admission_id, stay_from) AS (
    SELECT admission_id, ready_at FROM new_stays UNION SELECT admission_id, TIMESTAMP '-infinity' FROM fact_admission
),
new_procedures AS (
    SELECT procedure_id, load_timestamp AS first_seen,
           if(stay_from IS NULL OR doctor_from IS NULL, NULL, greatest(first_seen, stay_from, doctor_from)) AS ready_at
    FROM procedures_raw ANTI JOIN fact_procedure USING (procedure_id)
    LEFT JOIN stays USING (admission_id) LEFT JOIN doctors ON doctor_id = performing_doctor_id
    WHERE procedure_id IS NOT NULL AND load_timestamp IS NOT NULL
    -- include: plans/first_of_each_procedure.sql
)
FROM (SELECT 'admissions', * FROM new_stays UNION ALL SELECT 'procedures', * FROM new_procedures)
    facts (feed, record_id, first_seen, ready_at)
WHERE ready_at IS DISTINCT FROM first_seen
