-- open: procedure_key, admission_key
WITH
-- include: plans/after_fact_loads.sql
SELECT procedure_id, admission_id, p.* EXCLUDE (procedure_key, procedure_id, admission_key)
FROM procedures_after p LEFT JOIN stays_after s ON s.admission_key = p.admission_key
