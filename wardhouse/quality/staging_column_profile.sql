WITH
-- include: quality/staged_cells.sql
SELECT table_name, column_name, count(*) FILTER (is_real) AS row_count,
       count(*) FILTER (is_real AND value IS NULL) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (regexp_full_match(value, '[ \t\r\n]*')), NULL) AS blank_count,
       if(is_text, max(length(value))::INT, NULL) AS max_length
FROM cells GROUP BY table_name, column_name, is_text
