WITH
-- include: reports/dated_stays.sql
,
timed AS (
    SELECT *, strptime(procedure_date_key || lpad(procedure_time_key::VARCHAR, 4, '0'), '%Y%m%d%H%M') AS performed_at
    FROM fact_procedure JOIN stays USING (admission_key)
)
SELECT procedure_key, admission_key, if(performed_at < admitted_at, 'before_admission', 'after_discharge') AS issue,
       abs(date_diff('minute', performed_at, if(performed_at < admitted_at, admitted_at, discharged_at)))
           AS minutes_outside
FROM timed WHERE performed_at < admitted_at OR performed_at > discharged_at
