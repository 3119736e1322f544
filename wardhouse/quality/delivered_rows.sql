-- Fragment: the id and origin of every staged row.
delivered (feed, id, stamp, source_file) AS (
    SELECT 'patients', patient_id, load_timestamp, source_file FROM patients_raw
    UNION ALL SELECT 'doctors', doctor_id, load_timestamp, source_file FROM doctors_raw
    UNION ALL SELECT 'admissions', admission_id, load_timestamp, source_file FROM admissions_raw
    UNION ALL SELECT 'procedures', procedure_id, load_timestamp, source_file FROM procedures_raw
)
