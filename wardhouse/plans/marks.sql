-- Fragment: the stored marks of the two fact feeds.
marks AS (
    SELECT coalesce(max(last_successful_load) FILTER (table_name = 'admissions'), TIMESTAMP '1900-01-01') AS admissions,
           coalesce(max(last_successful_load) FILTER (table_name = 'procedures'), TIMESTAMP '1900-01-01') AS procedures
    FROM load_control
)
