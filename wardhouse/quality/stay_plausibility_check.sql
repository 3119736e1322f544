WITH
-- include: reports/dated_stays.sql
,
assessed AS (
    SELECT admission_key, admission_id,
           admitted IS NULL AS no_admission_date,
           discharged < admitted OR discharged_at < admitted_at AS discharged_before_admission,
           admitted IS NOT NULL AND (discharged - admitted) IS DISTINCT FROM length_of_stay_days
               AS length_disagrees_with_dates,
           discharged IS NULL AND admitted < DATE '2024-05-31' - 180 AS open_too_long,
           treatment_cost < 0 OR insurance_claim_amount < 0 AS negative_amount,
           insurance_claim_amount > treatment_cost AS claim_above_cost
    FROM stays
)
SELECT admission_key, admission_id, issue
FROM (UNPIVOT assessed ON COLUMNS(* EXCLUDE (admission_key, admission_id)) INTO NAME issue VALUE applies) WHERE applies
