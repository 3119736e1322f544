WITH
-- include: reports/dated_stays.sql
SELECT insurance_provider, date_trunc('month', discharged)::DATE AS discharge_month, count(*) AS stays,
       sum(treatment_cost)::DECIMAL(20, 2) AS total_cost,
       sum(coalesce(insurance_claim_amount, 0))::DECIMAL(20, 2) AS total_claimed,
       total_claimed::DOUBLE / nullif(total_cost, 0)::DOUBLE AS coverage,
       count(*) FILTER (coalesce(insurance_claim_amount, 0) > treatment_cost) AS overclaimed_stays
FROM stays WHERE discharged IS NOT NULL AND treatment_cost IS NOT NULL GROUP BY 1, 2
