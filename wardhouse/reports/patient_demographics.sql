WITH described_stays AS (
    SELECT dim_patient.*, patient_key AS patient, treatment_cost
    FROM dim_patient JOIN fact_admission USING (patient_key) WHERE is_current
)
-- include: reports/demographic_groups.sql
