-- Fragment: the stored warehouse after all four loaders.
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
,
-- include: plans/dimensions_after_load.sql
,
-- include: plans/facts_after_load.sql
