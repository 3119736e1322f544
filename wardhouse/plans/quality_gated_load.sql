WITH
patients_in AS (FROM patients_raw WHERE COLUMNS(['patient_id', 'first_name', 'last_name']) IS NOT NULL),
doctors_in AS (FROM doctors_raw WHERE COLUMNS(['doctor_id', 'first_name', 'last_name', 'specialization']) IS NOT NULL),
admissions_in AS (FROM admissions_raw
    WHERE COLUMNS(['admission_id', 'patient_id', 'doctor_id', 'admission_date']) IS NOT NULL),
procedures_in AS (FROM procedures_raw WHERE procedure_id IS NOT NULL),
-- include: plans/loaded_from_empty.sql
SELECT feed, staged_rows, staged_rows - complete_rows AS quarantined_rows, record_count
FROM (VALUES
    ('patients', (SELECT count(*) FROM patients_raw), (SELECT count(*) FROM patients_in),
        (SELECT count(*) FROM last_patients)),
    ('doctors', (SELECT count(*) FROM doctors_raw), (SELECT count(*) FROM doctors_in),
        (SELECT count(*) FROM last_doctors)),
    ('admissions', (SELECT count(*) FROM admissions_raw), (SELECT count(*) FROM admissions_in),
        (SELECT count(*) FROM stays)),
    ('procedures', (SELECT count(*) FROM procedures_raw), (SELECT count(*) FROM procedures_in),
        (SELECT count(*) FROM procedures))
) counts (feed, staged_rows, complete_rows, record_count)
