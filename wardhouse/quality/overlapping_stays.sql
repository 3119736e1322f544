WITH
-- include: reports/dated_stays.sql
,
spans (key, person, starts, ends) AS (
    SELECT admission_key, patient_id, admitted_at, coalesce(discharged_at, discharged, TIMESTAMP 'infinity') FROM stays
),
-- include: quality/overlapping_spans.sql
SELECT * RENAME (key AS admission_key, person AS patient_id) FROM overlapping
