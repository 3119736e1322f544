FROM (VALUES
    ('Patients', (SELECT count(patient_key) FROM dim_patient)),
    ('Doctors', (SELECT count(doctor_key) FROM dim_doctor)),
    ('Admissions', (SELECT count(admission_key) FROM fact_admission)),
    ('Procedures', (SELECT count(procedure_key) FROM fact_procedure))
) counts (table_name, record_count)
