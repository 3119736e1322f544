WITH
-- include: quality/delivered_rows.sql
,
-- include: plans/all_deliveries.sql
,
-- include: plans/last_of_each_id.sql
,
latest (feed, source_file) AS (
    SELECT 'patients', source_file FROM last_patients UNION ALL SELECT 'doctors', source_file FROM last_doctors
    UNION ALL SELECT 'admissions', source_file FROM last_admissions
    UNION ALL SELECT 'procedures', source_file FROM last_procedures
),
files AS (
    SELECT feed, source_file, max(stamp) AS last_stamp, count(id) AS named, count(*) - count(id) AS rows_without_id,
           (SELECT count(*) FROM latest l WHERE l.feed = d.feed AND l.source_file IS NOT DISTINCT FROM d.source_file)
               AS latest_rows
    FROM delivered d GROUP BY feed, source_file
)
SELECT feed, source_file, last_stamp, latest_rows, named - latest_rows AS superseded_rows, rows_without_id FROM files
