-- Fragment: the last delivery of each id in the *_in feeds.
last_patients AS (
    FROM patients_in WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY
        load_timestamp DESC, first_name DESC, last_name DESC, date_of_birth DESC, gender DESC, phone DESC,
        email DESC, address_line1 DESC, city DESC, state DESC, zip_code DESC, insurance_provider DESC,
        emergency_contact_name DESC, emergency_contact_phone DESC, source_file DESC) = 1
),
last_doctors AS (
    FROM doctors_in WHERE doctor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY
        load_timestamp DESC, first_name DESC, last_name DESC, specialization DESC, department DESC,
        hire_date DESC, salary DESC, phone DESC, email DESC, license_number DESC, source_file DESC) = 1
),
last_admissions AS (
    FROM admissions_in WHERE admission_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY
        load_timestamp DESC, patient_id DESC, doctor_id DESC, admission_date DESC, discharge_date DESC,
        room_number DESC, admission_type DESC, diagnosis_code DESC, diagnosis_description DESC,
        treatment_cost DESC, insurance_claim_amount DESC, source_file DESC) = 1
),
last_procedures AS (
    FROM procedures_in WHERE procedure_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY procedure_id ORDER BY
        load_timestamp DESC, admission_id DESC, procedure_code DESC, procedure_name DESC, procedure_date DESC,
        duration_minutes DESC, cost DESC, performing_doctor_id DESC, source_file DESC) = 1
)
