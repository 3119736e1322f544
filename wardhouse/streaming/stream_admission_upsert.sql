WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY
        load_timestamp DESC, patient_id DESC, doctor_id DESC, admission_date DESC, discharge_date DESC,
        room_number DESC,
        admission_type DESC, diagnosis_code DESC, diagnosis_description DESC, treatment_cost DESC,
        insurance_claim_amount DESC) AS age
    FROM admissions_raw
    WHERE admission_id IS NOT NULL AND load_timestamp IS NOT NULL AND year(admission_date) BETWEEN 2023 AND 2025
      AND coalesce(year(discharge_date), 2023) BETWEEN 2023 AND 2025
),
opening AS (
    FROM deliveries
    JOIN (SELECT patient_id, max(patient_key) AS patient_key FROM dim_patient WHERE is_current
        GROUP BY 1) USING (patient_id)
    JOIN (SELECT doctor_id, max(doctor_key) AS doctor_key FROM dim_doctor WHERE is_current GROUP BY 1) USING (doctor_id)
    QUALIFY age = max(age) OVER (PARTITION BY admission_id)
)
SELECT admission_id, patient_key, doctor_key,
       strftime(o.admission_date, '%Y%m%d')::INT AS admission_date_key,
       strftime(time_bucket(INTERVAL 15 MINUTE, o.admission_date), '%H%M')::INT AS admission_time_key,
       strftime(l.discharge_date, '%Y%m%d')::INT AS discharge_date_key,
       strftime(time_bucket(INTERVAL 15 MINUTE, l.discharge_date), '%H%M')::INT AS discharge_time_key,
       o.room_number, o.admission_type, l.treatment_cost, l.insurance_claim_amount,
       (l.discharge_date::DATE - l.admission_date::DATE)::INT AS length_of_stay_days
FROM opening o JOIN deliveries l USING (admission_id) WHERE l.age = 1
