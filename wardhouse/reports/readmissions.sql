-- Fragment: every discharge of a known patient, and whether they returned within thirty days.
-- include: reports/dated_stays.sql
,
kept AS (
    FROM (FROM stays QUALIFY admission_key = max(admission_key) OVER (PARTITION BY admission_id))
    WHERE patient_id IS NOT NULL AND admitted IS NOT NULL
),
outcomes AS (
    SELECT *, EXISTS (FROM kept other
        WHERE other.patient_id = kept.patient_id AND other.admitted - kept.discharged BETWEEN 1 AND 30) AS returned
    FROM kept WHERE discharged >= admitted
)
