-- Fragment: what a load of the *_in feeds puts into an empty warehouse.
-- include: plans/last_of_each_id.sql
,
stays AS (
    FROM last_admissions
    WHERE load_timestamp > TIMESTAMP '1900-01-01'
      AND patient_id IN (SELECT patient_id FROM last_patients)
      AND doctor_id IN (SELECT doctor_id FROM last_doctors)
      AND year(admission_date) BETWEEN 2023 AND 2025
      AND (discharge_date IS NULL OR year(discharge_date) BETWEEN 2023 AND 2025)
),
procedures AS (
    FROM last_procedures
    WHERE load_timestamp > TIMESTAMP '1900-01-01'
      AND admission_id IN (SELECT admission_id FROM stays)
      AND performing_doctor_id IN (SELECT doctor_id FROM last_doctors)
      AND year(procedure_date) BETWEEN 2023 AND 2025
)
