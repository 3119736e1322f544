WITH
-- include: quality/staged_cells.sql
,
assessed AS (
    SELECT table_name, column_name, 'max_length' AS rule,
           CASE WHEN column_name IN ('gender', 'zip_code', 'room_number') THEN 10
                WHEN regexp_matches(column_name, '(_id|phone|_code)$') THEN 20
                WHEN column_name IN ('state', 'license_number', 'admission_type') THEN 50
                WHEN column_name IN ('address_line1', 'procedure_name') THEN 200
                WHEN column_name = 'diagnosis_description' THEN 500 ELSE 100 END AS max_width,
           length(value) > max_width AS broken
    FROM cells WHERE is_text
    UNION ALL
    SELECT table_name, column_name, 'not_null', NULL, is_real AND value IS NULL FROM cells WHERE ordinal_position = 1
)
SELECT table_name, column_name, rule, max_width, count(*) FILTER (broken) AS violations,
       if(violations > 0, 'FAILED', 'PASSED') AS check_result
FROM assessed GROUP BY 1, 2, 3, 4
