-- open: doctor_key
WITH
-- include: plans/after_whole_load.sql
SELECT * EXCLUDE (doctor_key) FROM doctors_after
