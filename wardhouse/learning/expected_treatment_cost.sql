-- open: expected_cost, flagged
SELECT admission_key, treatment_cost FROM fact_admission
WHERE admission_date_key >= 20240301 AND treatment_cost > 0 AND length_of_stay_days >= 0
