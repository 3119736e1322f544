WITH
-- include: plans/after_fact_loads.sql
,
summarised_stays AS (FROM stays_after),
-- include: plans/department_measures.sql
SELECT *, EXISTS (
    FROM stays_after SEMI JOIN accepted_stays USING (admission_id)
    WHERE admission_date_key // 100 = strftime(metric_month, '%Y%m')::INT
) AS refreshed
FROM department_measures
