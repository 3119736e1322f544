-- Fragment: the stored warehouse after the two fact loaders alone.
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
,
patients_after AS (FROM dim_patient),
doctors_after AS (FROM dim_doctor),
-- include: plans/facts_after_load.sql
