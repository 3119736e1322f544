WITH newest AS (
    FROM dim_patient
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY effective_start_date DESC, patient_key DESC) = 1
),
described_stays AS (
    SELECT newest.*, patient_id AS patient, treatment_cost
    FROM fact_admission JOIN dim_patient USING (patient_key) JOIN newest USING (patient_id)
)
-- include: reports/demographic_groups.sql
