-- open: admission_key
WITH
-- include: plans/after_fact_loads.sql
SELECT * EXCLUDE (admission_key) FROM stays_after
