-- open: patient_key
WITH
-- include: plans/after_whole_load.sql
SELECT * EXCLUDE (patient_key) FROM patients_after
