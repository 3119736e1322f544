-- Fragment: the four feeds as delivered, for the load fragments to read.
patients_in AS (FROM patients_raw),
doctors_in AS (FROM doctors_raw),
admissions_in AS (FROM admissions_raw),
procedures_in AS (FROM procedures_raw)
