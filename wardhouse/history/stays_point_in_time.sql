WITH
-- include: reports/dated_stays.sql
,
timed AS (SELECT admission_key, patient_id, doctor_key, coalesce(admitted_at, admitted) AS moment FROM stays),
patients AS (
    SELECT admission_key, patient_key AS patient_key_then, insurance_provider FROM timed
    JOIN dim_patient v USING (patient_id)
    QUALIFY row_number() OVER (PARTITION BY admission_key ORDER BY
        if(v.effective_start_date <= moment, v.effective_start_date, NULL) DESC NULLS LAST, v.effective_start_date,
        patient_key DESC) = 1
),
doctors AS (
    SELECT admission_key, v.doctor_key AS doctor_key_then, v.department
    FROM timed JOIN dim_doctor USING (doctor_key) JOIN dim_doctor v USING (doctor_id)
    QUALIFY row_number() OVER (PARTITION BY admission_key ORDER BY
        if(v.effective_start_date <= moment, v.effective_start_date, NULL) DESC NULLS LAST, v.effective_start_date,
        v.doctor_key DESC) = 1
)
SELECT admission_key, patient_key_then, insurance_provider, doctor_key_then, department
FROM timed LEFT JOIN patients USING (admission_key) LEFT JOIN doctors USING (admission_key)
