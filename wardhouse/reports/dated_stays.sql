-- Fragment: every stay with its two days and moments, its patient and its department.
stays AS (
    SELECT s.*, patient_id, insurance_provider, department,
           strptime(admission_date_key::VARCHAR, '%Y%m%d')::DATE AS admitted,
           strptime(discharge_date_key::VARCHAR, '%Y%m%d')::DATE AS discharged,
           admitted + make_time(admission_time_key // 100, admission_time_key % 100, 0) AS admitted_at,
           discharged + make_time(discharge_time_key // 100, discharge_time_key % 100, 0) AS discharged_at
    FROM fact_admission s
    LEFT JOIN dim_patient p ON p.patient_key = s.patient_key
    LEFT JOIN dim_doctor d ON d.doctor_key = s.doctor_key
)
